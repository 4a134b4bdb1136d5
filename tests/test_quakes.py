"""Earthquake job tests that SQL alone can't express: endpoints, clustering, models and output files."""

import json
import math
import random
import threading
from collections import defaultdict
from dataclasses import replace
from datetime import date, datetime, timedelta
from urllib.parse import parse_qsl, urlsplit

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from millrace.functions.geo import EARTH_RADIUS_KM
from millrace.functions.times import epoch_millis
from millrace.operators.graphs import connected_components
from millrace.plans import quakes, quakes_sql
from millrace.quakes import feed, jobs, locations, reports
from millrace.quakes.alerts import AlertSender
from millrace.quakes.backfill import Backfill, EventService
from millrace.quakes.hotspots import HotspotModel, add_unit_vectors
from millrace.quakes.intensity import estimate_intensity
from millrace.quakes.sequences import LinkageConfig, sequences
from millrace.sources.clock import Clock
from millrace.sources.sql import Database
from millrace.sources.tables import POSITION_COLUMNS, QUAKE_MESSAGES, QUAKE_POLLS
from millrace.sources.web import RecordingTransport, Response, Transport
from millrace.streaming.snapshots import SnapshotTable
from tests.compare import (
    assert_contiguous_offsets,
    assert_matches_sql,
    assert_one_partition_per_key,
    assert_same_rows,
    collect_rows,
    fetch_sql_rows,
)

EVENT_SCHEMA = "event_id string, time_ms long, latitude double, longitude double"
ALERTS_URL = "http://alerts.example"
HOUR_MS = 3_600_000
START = datetime(2022, 1, 1)


def to_unit_vector(latitude, longitude):
    lat = math.radians(latitude)
    lon = math.radians(longitude)
    return np.array(
        [math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)]
    )


def great_circle_km(vector_a, vector_b):
    return 2 * EARTH_RADIUS_KM * math.asin(min(1, math.dist(vector_a, vector_b) / 2))


def mock_event_service(times, down_from=None, down_before=None):
    """Return a mock FDSN service with one event per timestamp.

    It responds with 503 to ranges that start before `down_before`, or at or after `down_from`.
    """

    class MockFdsnTransport(Transport):
        def send(self, request):
            params = dict(parse_qsl(urlsplit(request.url).query))
            start, end = (
                datetime.fromisoformat(params[name])
                for name in ("starttime", "endtime")
            )
            if not (down_before or datetime.min) <= start < (down_from or datetime.max):
                return Response(503)
            events = [
                {"id": f"e{index}", "properties": {"time": epoch_millis(time)}}
                for index, time in enumerate(times)
                if start <= time <= end
            ]
            page = events[int(params.get("offset", 1)) - 1 :][
                : int(params.get("limit", len(events)))
            ]
            payload = (
                {"count": len(events)}
                if "/count" in request.url
                else {"features": page}
            )
            return Response(200, json.dumps(payload))

    return MockFdsnTransport()


def test_coordinates_can_be_read_latitude_first(spark):
    body = '{"features":[{"geometry":{"coordinates":[-117.5,35.7,8.0]}}]}'
    polls = spark.createDataFrame(
        [(1, 200, body)], "poll_id long, http_status int, body string"
    )
    for latitude_first, expected in [(False, (35.7, -117.5)), (True, (-117.5, 35.7))]:
        responses = feed.parse_responses(
            polls, ["latitude", "longitude"], latitude_first
        )
        assert collect_rows(feed.flatten(responses)) == [(1, 0, *expected)]


def test_published_records_match_last_features(spark, any_dir):
    topic = quakes.quake_feed_publish(spark, any_dir)
    assert_same_rows(
        topic.drop(*POSITION_COLUMNS), fetch_sql_rows(any_dir, quakes_sql.LAST_FEATURES)
    )
    assert_contiguous_offsets(topic)
    assert_one_partition_per_key(topic, *locations.QUAKE_RECORD.columns)


def test_published_message_key_equals_value(spark, awkward_dir, job):
    topic = jobs.publish_feed(QUAKE_POLLS.stream_in(spark, awkward_dir), job)
    assert collect_rows(topic.read().selectExpr("msg_key = msg_value").distinct()) == [
        (True,)
    ]


def test_invalid_polls_and_records_are_quarantined_with_reason(spark, awkward_dir, job):
    jobs.publish_feed(QUAKE_POLLS.stream_in(spark, awkward_dir), job)
    expected_sql = f"SELECT poll_id, outcome FROM ({quakes_sql.POLL_OUTCOMES}) WHERE outcome <> 'ok'"
    rejects = spark.read.parquet(job.output("polls_rejects").path)
    assert_same_rows(
        rejects.select("poll_id", "verdict"), fetch_sql_rows(awkward_dir, expected_sql)
    )

    messages = QUAKE_MESSAGES.stream_in(spark, awkward_dir)
    jobs.push_alerts(
        messages, job, RecordingTransport(job.output("endpoint")), ALERTS_URL
    )
    expected_sql = f"""SELECT partition_no, msg_offset, verdict, msg_value
        FROM ({quakes_sql.DECODED_RECORDS}) JOIN quake_messages USING (partition_no, msg_offset)
        WHERE verdict <> 'ok'"""
    rejects = spark.read.parquet(job.output("alerts_rejects").path)
    actual = rejects.select(*POSITION_COLUMNS, "verdict", "msg_value")
    assert_same_rows(actual, fetch_sql_rows(awkward_dir, expected_sql))


@pytest.mark.parametrize("status", [503, 401])
def test_alerts_are_delivered_after_endpoint_recovers(spark, awkward_dir, job, status):
    class FailingTransport(Transport):
        def send(self, request):
            return Response(status)

    messages = QUAKE_MESSAGES.stream_in(spark, awkward_dir)
    with pytest.raises(StreamingQueryException, match="could not be delivered"):
        jobs.push_alerts(messages, job, FailingTransport(), ALERTS_URL)
    endpoint = RecordingTransport(job.output("endpoint"))
    deliveries = jobs.push_alerts(messages, job, endpoint, ALERTS_URL)
    expected = fetch_sql_rows(awkward_dir, quakes_sql.ALERT_TEXTS)
    assert_same_rows(deliveries.read(), [(*alert, 200) for alert in expected])
    keys = [
        (f"{job.identity()}/{partition}/{offset}",) for partition, offset, _ in expected
    ]
    assert_same_rows(endpoint.received(spark).select("key"), keys)


def test_rejected_alerts_do_not_block_others_and_can_be_resent(spark, awkward_dir, job):
    class Rejecter(Transport):
        def send(self, request):
            return Response(422 if request.body == "None" else 200)

    expected = fetch_sql_rows(awkward_dir, quakes_sql.ALERT_TEXTS)
    rejected = [(*alert, 422) for alert in expected if alert[2] == "None"]
    delivered = jobs.push_alerts(
        QUAKE_MESSAGES.stream_in(spark, awkward_dir), job, Rejecter(), ALERTS_URL
    )
    assert rejected and delivered.read().count() == len(expected) - len(rejected)
    assert_same_rows(AlertSender(job, Rejecter(), ALERTS_URL).resend(), rejected)
    for name, expected_count in [("first", len(rejected)), ("second", 0)]:
        endpoint = RecordingTransport(job.output(name))
        assert AlertSender(job, endpoint, ALERTS_URL).resend().isEmpty()
        assert endpoint.received(spark).count() == expected_count


def test_snapshots_continue_while_topic_is_idle(spark, awkward_dir, job, monkeypatch):
    monkeypatch.setattr(jobs, "SNAPSHOT_INTERVAL", timedelta(seconds=1))
    job, original_append, sizes = replace(job, follow=True), SnapshotTable.append, []

    def append_and_stop_after_third(self, df, label):
        original_append(self, df, label)
        sizes.append(self.latest().count())
        if len(sizes) == 3:
            job.stop.set()

    monkeypatch.setattr(SnapshotTable, "append", append_and_stop_after_third)
    watchdog = threading.Timer(120, job.stop.set)
    watchdog.start()
    jobs.sync_snapshots(
        QUAKE_MESSAGES.stream_in(spark, awkward_dir), job, Database.embedded(spark)
    )
    watchdog.cancel()
    assert len(sizes) >= 3 and set(sizes) == {
        len(fetch_sql_rows(awkward_dir, quakes_sql.FINAL_SNAPSHOT))
    }


def test_snapshot_sync_supports_shared_dir_uri(spark, awkward_dir, shared_by_uri):
    snapshot = quakes.quake_snapshot_sync(spark, awkward_dir)
    assert_matches_sql(snapshot, awkward_dir, quakes_sql.FINAL_SNAPSHOT)


def test_watch_app_supports_shared_dir_uri(spark, awkward_dir, shared_by_uri):
    snapshot = quakes.quake_watch_app(spark, awkward_dir)
    assert_matches_sql(snapshot, awkward_dir, quakes_sql.WATCHED_LOCATION_COUNTS)


def test_watch_app_runs_on_cluster_without_database_server(
    spark, awkward_dir, as_cluster
):
    snapshot = quakes.quake_watch_app(spark, awkward_dir)
    assert_matches_sql(snapshot, awkward_dir, quakes_sql.WATCHED_LOCATION_COUNTS)


def test_poller_resumes_and_fetches_events_exactly_once_at_poll_boundaries(spark, job):
    service = mock_event_service(
        [START + timedelta(seconds=second) for second in (4.999, 5, 8, 10)]
    )
    feeds = spark.createDataFrame(
        [(2**40, "http://feed.example")], ["poller_id", "address"]
    )
    for seconds in (6, 17):
        clock = Clock.between(START, START + timedelta(seconds=seconds))
        polls = jobs.poll_feeds(feeds, job, service, clock).read()
    responses = feed.parse_responses(polls, ["event_id"]).orderBy("poll_id")
    assert collect_rows(
        responses.selectExpr("poll_id", "second(host_time)", "features.event_id")
    ) == [
        (1, 0, []),
        (2, 5, ["e0"]),
        (3, 10, ["e1", "e2"]),
        (4, 15, ["e3"]),
    ]


def test_poll_ids_stay_sequential_when_poller_count_changes(spark, job):
    for num_pollers, seconds in [(3, 5), (1, 10), (2, 20)]:
        feeds = spark.range(num_pollers).selectExpr(
            "id AS poller_id", "'http://feed.example' AS address"
        )
        clock = Clock.between(START, START + timedelta(seconds=seconds))
        polls = jobs.poll_feeds(feeds, job, mock_event_service([]), clock).read()
    poll_ids = polls.orderBy("host_time", "poller_id").select("poll_id")
    assert collect_rows(poll_ids) == [(poll_id,) for poll_id in range(1, 12)]


def test_fetch_alerts_returns_boundary_events_once_and_fails_on_missing_slice(spark):
    times = [START + timedelta(hours=hours) for hours in (-1, 0, 6, 6, 6, 24, 25)]

    def fetch(**outage):
        service = EventService(
            "http://feed.example", mock_event_service(times, **outage), 2, attempts=1
        )
        return reports.fetch_alerts(
            spark, service, "red", START.date(), date(2022, 1, 2)
        )

    expected = [(f"e{n}", "red", times[n]) for n in range(1, 6)]
    assert_same_rows(fetch().select("event_id", "asked_level", "asked_from"), expected)
    with pytest.raises(RuntimeError, match="1 slices"):
        fetch(down_from=times[5])


def test_backfill_paginates_and_retries_only_incomplete_slices(job):
    minutes = [-1, 0, 10, 20, 30, 40, 60, 120, 149, 150]
    times = [START + timedelta(minutes=n) for n in minutes]
    cutoff = START + timedelta(hours=1)

    def run_backfill(**outage):
        service = EventService(
            "http://feed.example", mock_event_service(times, **outage), 2, attempts=1
        )
        return Backfill(job, START, times[-1], timedelta(hours=1)).run(
            service, slices_per_batch=2
        )

    with pytest.raises(RuntimeError, match="2 slices"):
        run_backfill(down_from=cutoff)
    ingested = run_backfill(down_before=cutoff).select("event_id", "slice_start")
    assert_same_rows(
        ingested, [(f"e{n}", times[n].replace(minute=0)) for n in range(1, 9)]
    )
    with pytest.raises(ValueError, match="other slices"):
        Backfill(job, START, times[-1], timedelta(hours=2))


def test_backfill_completes_empty_slice_on_no_content_response(job):
    class NoContentTransport(Transport):
        def send(self, request):
            return (
                Response(200, '{"count": 0}')
                if "/count" in request.url
                else Response(204)
            )

    backfill = Backfill(job, START, START + timedelta(hours=2), timedelta(hours=1))
    assert backfill.run(
        EventService("http://feed.example", NoContentTransport())
    ).isEmpty()


def test_alert_report_has_one_line_per_event(spark, awkward_dir, folder):
    polls = QUAKE_POLLS.read_in(spark, awkward_dir)
    start = date(2021, 1, 1)
    run_date = date(2023, 1, 1)
    report = reports.write_alert_report(polls, folder.path, "red", start, run_date)
    written_times = [
        int(line.split()[0]) for (line,) in collect_rows(spark.read.text(folder.path))
    ]
    assert written_times and sorted(written_times) == sorted(
        row.time_ms for row in report.collect()
    )


def test_snapshot_rerun_overwrites_only_requested_dates(spark, awkward_dir, folder):
    records = locations.decode_records(QUAKE_MESSAGES.read_in(spark, awkward_dir))
    before = collect_rows(locations.backfill_snapshots(records, folder.path))
    day = START.date()
    doubled = [(*row[:3], row[3] * (2 if row[0] == day else 1)) for row in before]
    other_days = [row for row in before if row[0] != day]
    assert 0 < len(other_days) < len(before)
    for rerun_df, expected in [
        (records.union(records), doubled),
        (records.limit(0), other_days),
    ]:
        after = locations.backfill_snapshots(rerun_df, folder.path, [day])
        assert_same_rows(after, expected)
        assert_same_rows(
            spark.read.parquet(folder.path).select(*after.columns), expected
        )


def brute_force_sequences(events):
    points = {
        event_id: (time, to_unit_vector(*coords)) for event_id, time, *coords in events
    }
    unvisited = set(points)
    while unvisited:
        members = [unvisited.pop()]
        for member in members:
            time, vector = points[member]
            in_window = (
                other for other in unvisited if abs(points[other][0] - time) <= HOUR_MS
            )
            neighbours = [
                other
                for other in in_window
                if great_circle_km(points[other][1], vector) <= 10
            ]
            members += neighbours
            unvisited -= set(neighbours)
        yield from ((member, min(members), len(members)) for member in members)


@pytest.mark.parametrize("direct_pairs", [1, 1_024])
def test_sequences_match_brute_force_near_linkage_threshold(
    spark, sliced, direct_pairs
):
    rng, events = random.Random(0), []
    for latitude, longitude in [(0, 179.7), (89.5, 0), (-45, 20)]:
        for swarm in range(7):
            for _ in range(14):
                event_lat = min(90, latitude + swarm * 0.07 + rng.uniform(0, 0.015))
                event_lon = (
                    longitude + swarm * 0.07 + rng.uniform(0, 0.015) + 180
                ) % 360 - 180
                time = int((swarm * 1.2 + rng.uniform(-3, -2.2)) * HOUR_MS)
                events.append(
                    (f"{rng.random():.8f}", time, float(event_lat), event_lon)
                )
    events += [(f"blast{n}", n // 2 * HOUR_MS + (n > 3), 10.0, 10.0) for n in range(8)]
    expected = list(brute_force_sequences(events))
    assert 6 < len({sequence_id for _, sequence_id, _ in expected}) < 21
    result = sequences(
        spark.createDataFrame(events, EVENT_SCHEMA),
        LinkageConfig(direct_pairs=direct_pairs),
    )
    assert_same_rows(result, expected)


def test_sequences_match_brute_force_when_cells_are_subdivided(spark, monkeypatch):
    rng = random.Random(1)
    events = []
    depths = set()
    box = LinkageConfig.box
    monkeypatch.setattr(
        LinkageConfig, "box", lambda self, depth: depths.add(depth) or box(self, depth)
    )
    for _ in range(70):
        base_lat = rng.uniform(40, 40.7)
        base_lon = rng.uniform(179.6, 180.5)
        hour = rng.uniform(0, 3)
        for _ in range(rng.choice([1, 4, 25])):
            event_id = f"{rng.random():.9f}"
            time = int((hour + rng.uniform(0, 0.4)) * HOUR_MS)
            latitude = base_lat + rng.uniform(0, 0.012)
            events.append(
                (
                    event_id,
                    time,
                    latitude,
                    (base_lon + rng.uniform(0, 0.015) + 180) % 360 - 180,
                )
            )
    result = sequences(
        spark.createDataFrame(events, EVENT_SCHEMA), LinkageConfig(direct_pairs=2)
    )
    assert_same_rows(result, brute_force_sequences(events))
    assert max(depths) >= 2


def test_dense_swarm_does_not_cause_unrelated_edges_to_be_reprocessed(
    spark, monkeypatch
):
    rng, nodes_per_call = random.Random(2), []

    def spy_connected_components(edges):
        nodes_per_call.append({node for edge in collect_rows(edges) for node in edge})
        return connected_components(edges)

    monkeypatch.setattr(
        "millrace.quakes.sequences.connected_components", spy_connected_components
    )
    events = [(f"blast{n}", n * HOUR_MS, 10.0, 10.0) for n in range(6)]
    events += [
        (f"swarm{n}", 0, rng.uniform(40, 40.2), rng.uniform(20, 20.2))
        for n in range(60)
    ]
    result = sequences(
        spark.createDataFrame(events, EVENT_SCHEMA), LinkageConfig(direct_pairs=1)
    )
    assert_same_rows(result, brute_force_sequences(events))
    assert (
        len(nodes_per_call) > 1
        and sum("blast0" in nodes for nodes in nodes_per_call) == 1
    )


def assert_converged(assignments, num_clusters):
    members = defaultdict(list)
    for row in assignments.collect():
        centre = (row.cluster_no, row.centre_latitude, row.centre_longitude)
        members[centre].append(to_unit_vector(row.latitude, row.longitude))
    assert sorted(cluster_no for cluster_no, *_ in members) == list(range(num_clusters))
    centres = [to_unit_vector(*coords) for _, *coords in members]
    for centre, points in zip(centres, members.values()):
        assert great_circle_km(sum(points) / np.linalg.norm(sum(points)), centre) <= 25
        for point in points:
            assert (
                great_circle_km(point, centre)
                <= min(great_circle_km(point, c) for c in centres) + 1e-3
            )


def test_hotspot_clustering_converges(spark, any_dir):
    events = feed.events(QUAKE_POLLS.read_in(spark, any_dir), "latitude", "longitude")
    assignments = quakes.quake_hotspots(spark, any_dir)
    assert assignments.count() == add_unit_vectors(events).count()
    assert_converged(assignments.join(events, "event_id"), 12)


@pytest.mark.parametrize(
    ("places", "regions"),
    [
        (
            [
                (90.0, 5.0),
                (90.0, -70.0),
                (0.0, 180.0),
                (-0.0, -180.0),
                (0.0, 0.0),
                (91.0, 0.0),
            ],
            3,
        ),
        ([(10.0, 10.0)] * 300 + [(10.0, 10 + n * 1e-9) for n in range(13)], 12),
    ],
    ids=["few places", "nearly one place"],
)
def test_hotspot_clusters_are_never_empty(spark, places, regions):
    events = spark.createDataFrame(
        [(str(n), 0, *coords) for n, coords in enumerate(places)], EVENT_SCHEMA
    )
    assert_converged(
        HotspotModel.fit(add_unit_vectors(events)).assign(add_unit_vectors(events)),
        regions,
    )


def test_intensity_estimates_match_least_squares_fit(spark, any_dir, folder):
    events = fetch_sql_rows(
        any_dir,
        f"""WITH {quakes_sql.EVENTS_CTE}
        SELECT event_id, cdi IS NOT NULL AND time_ms < epoch_ms(TIMESTAMP '2022-01-03'),
               cdi, [1, mag, depth_km]
        FROM latest WHERE time_ms + mag + depth_km IS NOT NULL""",
    )
    labels, features = zip(*[row[2:] for row in events if row[1]])
    weights = np.linalg.lstsq(np.array(features), np.array(labels))[0]
    expected = {
        event_id: weights @ row
        for event_id, is_training, _, row in events
        if not is_training
    }
    polls = QUAKE_POLLS.read_in(spark, any_dir)
    estimates = collect_rows(
        estimate_intensity(polls, datetime(2022, 1, 3), folder.path)
    )
    assert {event_id: estimate for event_id, _, estimate in estimates} == pytest.approx(
        expected
    )
    squared_errors = [
        (estimate - cdi) ** 2 for _, cdi, estimate in estimates if cdi is not None
    ]
    assert (folder / "report.json").read_json()["rmse"] == pytest.approx(
        np.mean(squared_errors) ** 0.5
    )


@pytest.mark.parametrize("reports", [[3.0], [2.0, 4.0]])
def test_intensity_estimate_is_label_mean_when_features_are_constant(
    spark, folder, reports
):
    features = [
        {
            "id": str(cdi),
            "properties": {"time": 0, "mag": 1, "cdi": cdi},
            "geometry": {"coordinates": [0, 0, 5]},
        }
        for cdi in [*reports, None]
    ]
    poll = (1, 200, json.dumps({"features": features}))
    polls = spark.createDataFrame([poll], "poll_id long, http_status int, body string")
    assert_same_rows(
        estimate_intensity(polls, START, folder.path), [("None", None, 3.0)]
    )
