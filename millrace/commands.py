"""The jobs that the command line offers.

A command's keyword-only parameters become its options; lengths of time are given in seconds and
times in UTC. A command that takes a ``job`` gets its ``source`` as a stream and can be resumed.
One that returns the rows of the table that it keeps also has the option ``--export``.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from millrace.functions.times import epoch_millis, timestamp_literal
from millrace.market import backtest as backtests
from millrace.market import jobs as market_jobs
from millrace.market import windows
from millrace.market.strategy import Crossover
from millrace.messaging import consumers, producers, shared_broker, upkeep, users
from millrace.messaging.framed import FramedTable
from millrace.messaging.registry import register
from millrace.pages import jobs as page_jobs
from millrace.plans import get_all_plans
from millrace.quakes import jobs as quake_jobs
from millrace.quakes import locations, reports
from millrace.quakes.alerts import AlertSender
from millrace.quakes.backfill import Backfill, EventService
from millrace.session import get_settings_by_prefix
from millrace.sources import sql, tables
from millrace.sources.clock import Clock, utc_now
from millrace.sources.files import Location
from millrace.sources.kafka import Broker
from millrace.sources.topics import (
    Declaration,
    FileTopic,
    FileTopicProvider,
    TopicHost,
    to_messages,
)
from millrace.sources.web import HttpTransport
from millrace.streaming.job import Job
from millrace.streaming.keyed_state import read_saved_counts
from millrace.streaming.watermarks import WINDOW_EXPIRY, WINDOW_LENGTH
from millrace.telemetry import exposition, liveness
from millrace.telemetry.catalog import DEFAULT_BUCKET_BOUNDS, Catalog
from millrace.telemetry.monitor import METRIC_AGGREGATORS, Monitor
from millrace.words import jobs as word_jobs
from millrace.words.counts import answer_count_requests


class Command(NamedTuple):
    """A function to run, the table that it reads, and whether its rows must come in order."""

    run: Callable[..., None]
    source: tables.Table | None
    in_order: bool


COMMANDS: dict[str, Command] = {}

TOPIC_FOLDER_SETTING = "spark.millrace.topicFolder"


def command(source: tables.Table | None = None, in_order: bool = False) -> Callable:
    """Offer a function as the command of the same name."""

    def register(run: Callable[..., None]) -> Callable[..., None]:
        COMMANDS[run.__name__.replace("_", "-")] = Command(run, source, in_order)
        return run

    return register


def get_configured_broker(spark: SparkSession) -> TopicHost | None:
    """The Kafka cluster or the folder of topics that the session's settings name, if any."""
    folder = spark.conf.get(TOPIC_FOLDER_SETTING, None)
    return Broker.configured(spark) if folder is None else FileTopicProvider(folder)


@command()
def query(spark: SparkSession, *, name: str, data_dir: str, target: str = "") -> None:
    """Run a ready-made query over a data folder, and store its result or show its first rows."""
    plans = get_all_plans()
    if name not in plans:
        raise SystemExit(
            f"there is no query {name}; choose from: {', '.join(sorted(plans))}"
        )
    result = plans[name](spark, data_dir)
    if target:
        result.write.parquet(target)
    else:
        result.show(truncate=60)


@command(tables.POSTS)
def count_words(source: DataFrame, job: Job) -> DataFrame:
    """Keep a running count of every word."""
    return word_jobs.count_words(source, job).read()


@command()
def list_state(job: Job, *, step: str, listing: str) -> None:
    """Write every key and count in the saved state of a step, such as word_counts."""
    read_saved_counts(job, step).write.parquet(listing)


@command(tables.COUNT_REQUESTS)
def look_up_words(source: DataFrame, *, counts: str, target: str) -> None:
    """Answer count requests from the word_counts folder that count-words keeps."""
    table = word_jobs.get_word_count_table(Location(source.sparkSession, counts))
    answer_count_requests(source, table.read()).write.parquet(target)


@command(tables.COUNT_REQUESTS)
def serve_counts(source: DataFrame, job: Job, *, counts: str) -> None:
    """Keep answering count requests as they arrive, while count-words keeps the counts."""
    word_jobs.serve_counts(
        source, job, word_jobs.get_word_count_table(Location(job.spark, counts))
    )


@command(tables.POSTS)
def track_frequent_words(source: DataFrame, job: Job) -> DataFrame:
    """Track the most frequent words in state of fixed size."""
    return word_jobs.track_frequent_words(source, job)


@command(tables.PAGE_VIEWS)
def count_views(source: DataFrame, job: Job) -> DataFrame:
    """Keep a running count of views per page."""
    return page_jobs.count_views(source, job).read()


@command(tables.PAGE_VIEWS)
def count_recent_views(source: DataFrame, job: Job) -> DataFrame:
    """Keep views per page over the last hour, refreshed every 15 minutes."""
    return page_jobs.count_recent_views(source, job).read()


@command(tables.PAGE_VIEWS)
def rekey_views(
    source: DataFrame, job: Job, *, member: str = "id", partitions: int = 8
) -> None:
    """Republish page views keyed by one of their members."""
    page_jobs.rekey_views(source, job, member, partitions)


@command(tables.PAGE_VIEWS)
def keep_sessions(
    source: DataFrame, job: Job, *, pause: timedelta = page_jobs.SESSION_GAP
) -> DataFrame:
    """Keep every user's visits."""
    return page_jobs.keep_sessions(source, job, pause)


@command()
def poll_quakes(job: Job, *, address: Sequence[str]) -> None:
    """Poll FDSN event services every five seconds and record the responses."""
    feeds = job.spark.createDataFrame(
        enumerate(address), "poller_id bigint, address string"
    )
    quake_jobs.poll_feeds(feeds, job, _build_http_transport(job.spark), Clock())


@command(tables.QUAKE_POLLS)
def watch_quakes(
    source: DataFrame,
    job: Job,
    *,
    endpoint: str,
    table: str = "earthquake",
    latitude_first: bool = False,
) -> None:
    """Run the whole earthquake watcher: topic, alerts and SQL snapshots."""
    transport = _build_http_transport(job.spark)
    database = _get_database(job.spark)
    quake_jobs.run_watcher(
        source, job, transport, endpoint, database, table, latitude_first
    )


@command(tables.QUAKE_POLLS)
def publish_quakes(
    source: DataFrame, job: Job, *, latitude_first: bool = False
) -> None:
    """Publish the last feature of every feed response."""
    quake_jobs.publish_feed(source, job, latitude_first)


@command(tables.QUAKE_MESSAGES)
def push_alerts(source: DataFrame, job: Job, *, endpoint: str) -> None:
    """Push the title of every earthquake record to an endpoint."""
    quake_jobs.push_alerts(source, job, _build_http_transport(job.spark), endpoint)


@command()
def resend_alerts(job: Job, *, endpoint: str) -> DataFrame:
    """Push the alerts that the endpoint refused once more, and keep those that still fail."""
    return AlertSender(job, _build_http_transport(job.spark), endpoint).resend()


@command(tables.QUAKE_MESSAGES)
def sync_snapshots(source: DataFrame, job: Job, *, table: str = "earthquake") -> None:
    """Append snapshots of the counts per location to an SQL table."""
    quake_jobs.sync_snapshots(source, job, _get_database(job.spark), table)


@command(tables.QUAKE_POLLS)
def keep_catalog(source: DataFrame, job: Job) -> DataFrame:
    """Keep the newest revision of every earthquake."""
    return quake_jobs.keep_catalog(source, job).read()


@command(tables.QUAKE_POLLS)
def alert_report(
    source: DataFrame,
    *,
    target: str,
    start: date,
    run_date: date,
    level: str = "orange",
) -> None:
    """Write the earthquakes of one alert level between two dates as text."""
    reports.write_alert_report(source, target, level, start, run_date)


@command()
def fetch_alerts(
    spark: SparkSession,
    *,
    address: str,
    target: str,
    start: date,
    run_date: date,
    level: str = "orange",
) -> None:
    """Ask an FDSN event service for one alert level between two dates, and write it as text."""
    service = EventService(address, _build_http_transport(spark))
    reports.write_report_lines(
        reports.fetch_alerts(spark, service, level, start, run_date), target
    )


@command()
def backfill_feed(
    job: Job,
    *,
    address: str,
    start: datetime,
    end: datetime,
    slice_length: timedelta = timedelta(hours=1),
) -> None:
    """Fetch a time range from an FDSN event service in slices."""
    Backfill(job, start, end, slice_length).run(
        EventService(address, _build_http_transport(job.spark))
    )


@command(tables.QUAKE_MESSAGES)
def backfill_snapshots(
    source: DataFrame, *, target: str, dates: Sequence[date] = ()
) -> None:
    """Rebuild the daily snapshots of counts per location, for all dates or some."""
    locations.backfill_snapshots(
        locations.decode_records(source), target, dates or None
    )


@command()
def poll_bars(job: Job, *, endpoint: str, symbols: Sequence[str]) -> None:
    """Poll the latest bars of a watchlist every second and record the responses."""
    schema = "poller_id bigint, watchlist array<string>"
    watchlists = job.spark.createDataFrame([(0, list(symbols))], schema)
    market_jobs.poll_bars(
        watchlists, job, _build_http_transport(job.spark), endpoint, Clock()
    )


@command(tables.BAR_POLLS, in_order=True)
def trade(source: DataFrame, job: Job, *, fast: int = 10, slow: int = 20) -> None:
    """Run the whole trading flow: bar topic, signals, order topic and dispatch log."""
    market_jobs.trade(source, job, Crossover(((fast, slow),)))


@command(tables.BAR_POLLS)
def publish_bars(source: DataFrame, job: Job) -> None:
    """Publish the polled bars of watched symbols."""
    market_jobs.publish_bars(source, job)


@command(tables.BAR_POLLS)
def keep_latest_bars(source: DataFrame, job: Job) -> DataFrame:
    """Keep each symbol's newest bar."""
    return market_jobs.keep_latest_bars(source, job).read()


@command(tables.BAR_POLLS)
def roll_up_bars(
    source: DataFrame, job: Job, *, length: timedelta = WINDOW_LENGTH
) -> DataFrame:
    """Keep one bar per symbol and window."""
    return windows.maintain_window_bars(source, job, length).read()


@command(tables.BAR_POLLS, in_order=True)
def expire_windows(
    source: DataFrame,
    job: Job,
    *,
    length: timedelta = WINDOW_LENGTH,
    expiry: timedelta = WINDOW_EXPIRY,
) -> DataFrame:
    """Sum volume in windows that stop taking bars some time after their end."""
    return windows.ExpiringWindows(job, length, expiry).run(source)


@command(tables.STOCK_ORDERS)
def dispatch_orders(source: DataFrame, job: Job) -> None:
    """Write a dispatch entry for every order."""
    market_jobs.dispatch_orders(source, job)


@command(tables.STOCK_ORDERS, in_order=True)
def track_order_flow(
    source: DataFrame,
    job: Job,
    *,
    length: timedelta = WINDOW_LENGTH,
    expiry: timedelta = WINDOW_EXPIRY,
) -> None:
    """Count buys and sells per symbol in windows that close by a watermark."""
    market_jobs.track_order_flow(source, job, length, expiry)


@command(tables.PRICE_BARS)
def merge_history(source: DataFrame, job: Job) -> DataFrame:
    """Merge price loads and their corrections into one history."""
    return market_jobs.merge_history(source, job).read()


@command(tables.PRICE_BARS)
def backtest(
    source: DataFrame,
    *,
    target: str,
    fast: int = 10,
    slow: int = 20,
    cash: float = backtests.Account.cash,
    commission: float = backtests.Account.commission,
) -> None:
    """Backtest a moving-average crossover on every symbol."""
    account = backtests.Account(cash, commission)
    backtests.write_backtest(source, target, Crossover(((fast, slow),)), account)


@command(tables.PRICE_BARS)
def mark_to_market(
    source: DataFrame,
    *,
    target: str,
    fast: int = 10,
    slow: int = 20,
    cash: float = backtests.Account.cash,
    commission: float = backtests.Account.commission,
) -> None:
    """Write every symbol's position and equity at every bar of a crossover backtest."""
    account = backtests.Account(cash, commission)
    backtests.write_equity_curves(source, target, Crossover(((fast, slow),)), account)


@command(tables.TELEMETRY)
def monitor(
    source: DataFrame,
    job: Job,
    *,
    families: Sequence[str] = tuple(METRIC_AGGREGATORS),
    bounds: Sequence[float] = DEFAULT_BUCKET_BOUNDS,
    metrics_file: str = "",
) -> None:
    """Keep every worker's counters, gauges and histograms, and those that a JSON file adds."""
    Monitor(job, families, bounds, _load_custom_metrics(job.spark, metrics_file)).run(
        source
    )


@command()
def monitor_pages(
    job: Job,
    *,
    pages: str,
    bounds: Sequence[float] = DEFAULT_BUCKET_BOUNDS,
    metrics_file: str = "",
) -> None:
    """Write each worker's metrics page from the tables that a monitor job keeps."""
    Monitor(
        job, bounds=bounds, added=_load_custom_metrics(job.spark, metrics_file)
    ).write_pages(pages)


@command(tables.TELEMETRY)
def metrics_pages(source: DataFrame, *, target: str) -> None:
    """Write each worker's metrics page from stored telemetry."""
    exposition.write_worker_pages(source, target)


@command(tables.TELEMETRY)
def track_acknowledgements(
    source: DataFrame, job: Job, *, deadline: timedelta = liveness.ACK_DEADLINE
) -> DataFrame:
    """Match received messages with their acknowledgements."""
    return liveness.track_acknowledgements(source, job, deadline).read()


@command(tables.TELEMETRY)
def track_silences(
    source: DataFrame, job: Job, *, longest: timedelta = liveness.MAX_IDLE_TIME
) -> DataFrame:
    """Keep alerts for workers that fall silent."""
    return liveness.track_silences(source, job, longest).read()


@command()
def send(
    spark: SparkSession, *, to: str, value: str, key: str = "", partitions: int = 8
) -> None:
    """Append one message to a topic, to try a consumer out.

    The topic is a name on the broker if one is configured, and else a folder.
    """
    now = utc_now()
    message = to_messages(
        spark.range(1),
        time=timestamp_literal(now),
        key=lit(key) if key else None,
        value=lit(value),
    )
    if broker := get_configured_broker(spark):
        topic = broker.declare(spark, Declaration(to, partitions))
    else:
        topic = FileTopic(Location(spark, to), partitions)
    topic.append(message, ["id"], epoch_millis(now), producer="command line")


@command()
def publish_all(
    job: Job, *, quake_polls: str, bar_polls: str, orders: str
) -> DataFrame:
    """Run the producers of the topics quakes, bars and orders together, and describe the topics."""
    sources = {
        tables.QUAKE_POLLS: quake_polls,
        tables.BAR_POLLS: bar_polls,
        tables.STOCK_ORDERS: orders,
    }
    streams = [table.stream(job.spark, path) for table, path in sources.items()]
    return shared_broker.describe_topics(shared_broker.publish_all(*streams, job))


@command()
def run_timers(job: Job) -> None:
    """Publish two greetings every five seconds and ten numbers every minute."""
    producers.run_timers(job, Clock())


@command()
def publish_draws(job: Job) -> None:
    """Publish one random number every five seconds and log its receipt."""
    producers.publish_random_numbers(job, Clock())


@command(tables.TOPIC_MESSAGES)
def log_messages(source: DataFrame, job: Job, *, prefix: str = "") -> None:
    """Write every message as a line of text."""
    consumers.log_messages(source, job, prefix)


@command(tables.TOPIC_MESSAGES)
def forward(
    source: DataFrame, job: Job, *, suffix: str = consumers.DEFAULT_SUFFIX
) -> None:
    """Pass messages through two stages, the second of which appends a suffix."""
    consumers.forward_with_suffix(source, job, suffix)


@command(tables.TOPIC_MESSAGES)
def fan_out(
    source: DataFrame,
    job: Job,
    *,
    endpoint: str,
    in_flight: int = 10,
    consumer_count: int = consumers.DEFAULT_CONSUMERS,
) -> None:
    """Send one web request per number record."""
    consumers.fan_out(
        source,
        job,
        _build_http_transport(job.spark),
        endpoint,
        in_flight,
        consumer_count,
    )


@command()
def register_schema(
    spark: SparkSession, *, registry: str, subject: str, schema_file: str
) -> None:
    """Add a JSON Schema to a registry folder as a subject's next version, and print its id."""
    json_schema = json.dumps(Location(spark, schema_file).read_json())
    print(register(Location(spark, registry), subject, json_schema))


@command(tables.TOPIC_MESSAGES)
def publish_valid(source: DataFrame, job: Job, *, registry: str, subject: str) -> None:
    """Publish the messages that fit a subject's newest schema, framed with its id."""
    users.publish_valid(
        source, job, tables.SUBJECT_SCHEMAS.read(job.spark, registry), subject
    )


@command(tables.TOPIC_MESSAGES)
def ingest_framed(source: DataFrame, job: Job, *, registry: str, subject: str) -> None:
    """Land the valid records of a schema-framed topic in one typed table."""
    schemas = tables.SUBJECT_SCHEMAS.read(job.spark, registry)
    FramedTable.of_job(job, schemas, subject).ingest(source, job)


@command()
def replay_quarantine(
    spark: SparkSession, *, quarantine: str, registry: str, subject: str, target: str
) -> DataFrame:
    """Recover the quarantined messages that now pass into a table, and keep the others."""
    folders = Location(spark, target), Location(spark, quarantine)
    schemas = tables.SUBJECT_SCHEMAS.read(spark, registry)
    return FramedTable(*folders, schemas, subject).replay().quarantined()


@command(tables.TOPIC_MESSAGES)
def keep_users(source: DataFrame, job: Job) -> DataFrame:
    """Keep the current users from a topic of updates and deletions."""
    return users.keep_users(source, job).read()


@command(tables.TOPIC_MESSAGES, in_order=True)
def archive(source: DataFrame, job: Job, *, since: datetime) -> None:
    """Archive topics byte for byte from a point in time."""
    upkeep.archive_since(source, job, since)


@command(tables.QUAKE_MESSAGES, in_order=True)
def remove_retries(source: DataFrame, job: Job) -> None:
    """Copy a topic without its producer retries."""
    upkeep.remove_retries(source, job)


@command()
def export_table(
    spark: SparkSession, *, table: str, target: str, url: str = "", split_by: str = ""
) -> None:
    """Export an SQL table and the description of its columns."""
    if url:
        spark.conf.set(f"{sql.SETTING_PREFIX}url", url)
    sql.export_table(_get_database(spark), table, target, split_by or None)


def _build_http_transport(spark: SparkSession) -> HttpTransport:
    return HttpTransport(
        get_settings_by_prefix(spark, "spark.millrace.http.secretHeader.")
    )


def _load_custom_metrics(spark: SparkSession, path: str) -> Catalog:
    return Catalog.from_json(Location(spark, path).read_json() if path else {})


def _get_database(spark: SparkSession) -> sql.Database:
    database = sql.Database.configured(spark)
    if database is None:
        raise SystemExit(
            f"set {sql.SETTING_PREFIX}url, and its user and password likewise"
        )
    return database
