"""Worker metric definitions: which callbacks update each metric and how its series are labelled.

Names and labels match those that existing dashboards query, including misspellings.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class Metric:
    """A metric definition.

    ``kinds`` maps each callback kind to its weight. ``labels`` maps at most two label names to
    their source columns. ``measure`` is the value each callback contributes: ``calls`` (1) or a
    numeric column. Nulls are ignored, except that a null ``n`` counts as 1. Contributions are
    summed unless a gauge sets ``keeps_last``. A histogram without ``bounds`` uses its monitor's.
    """

    name: str
    description: str
    kinds: Mapping[str, int]
    labels: Mapping[str, str] = field(default_factory=dict)
    measure: str = "calls"
    keeps_last: bool = False
    bounds: Sequence[float] | None = None

    def __post_init__(self) -> None:
        names = [
            self.name,
            self.measure,
            *self.kinds,
            *self.labels,
            *self.labels.values(),
        ]
        if not all(re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name) for name in names):
            raise ValueError(
                f"names in {self.name!r} take only letters, digits and underscores"
            )
        if not self.kinds or len(self.labels) > 2 or "le" in self.labels:
            raise ValueError(
                f"{self.name} needs a kind, and at most two labels other than le"
            )
        if self.keeps_last and self.measure == "calls":
            raise ValueError(f"{self.name} needs a column whose last value it keeps")


@dataclass(frozen=True)
class Catalog:
    """Metric definitions grouped by metric type."""

    counters: Sequence[Metric] = ()
    gauges: Sequence[Metric] = ()
    histograms: Sequence[Metric] = ()

    def __post_init__(self) -> None:
        for names in (
            [metric.name for metric in self],
            [*map(self.exposed_name, self)],
        ):
            if len(set(names)) < len(names):
                raise ValueError("every metric needs a name of its own")
        if any(metric.measure == "calls" for metric in self.histograms):
            raise ValueError("a histogram needs a column to observe")

    @classmethod
    def from_json(cls, config: Mapping[str, Sequence[dict]]) -> Catalog:
        """Build a catalog from lists of metric definitions, keyed by metric type."""
        return cls(
            **{
                name: [Metric(**spec) for spec in specs]
                for name, specs in config.items()
            }
        )

    def __iter__(self) -> Iterator[Metric]:
        return iter((*self.counters, *self.gauges, *self.histograms))

    def __add__(self, other: Catalog) -> Catalog:
        return Catalog(
            **{
                name: (*metrics, *vars(other)[name])
                for name, metrics in vars(self).items()
            }
        )

    def bounded(self, bounds: Sequence[float]) -> Catalog:
        """Return a copy that applies these bucket bounds to histograms that have none."""
        histograms = [
            replace(metric, bounds=metric.bounds or bounds)
            for metric in self.histograms
        ]
        return replace(self, histograms=histograms)

    def exposed_name(self, metric: Metric) -> str:
        """Return the name exposed to Prometheus, which has a ``_total`` suffix for counters."""
        return f"{metric.name}_total" if metric in self.counters else metric.name


PARTITION_LABELS = {"topic": "topic", "partition": "partition_no"}

COUNTERS = (
    Metric("messages_received", "Messages that reached the worker.", {"message_in": 1}),
    Metric(
        "messages_received_per_topic",
        "Messages that reached the worker, by topic.",
        {"message_in": 1},
        {"topic": "topic"},
    ),
    Metric("total_events", "Events that streams began to process.", {"event_in": 1}),
    Metric(
        "total_events_per_stream",
        "Events that each stream began to process.",
        {"event_in": 1},
        {"stream": "stream_label"},
    ),
    Metric(
        "table_operations",
        "Reads, updates and deletes on each state table.",
        {"table_get": 1, "table_set": 1, "table_del": 1},
        {"table": "table_label", "operation": "operation"},
    ),
    Metric(
        "topic_messages_sent",
        "Sends that were attempted, by topic.",
        {"send_initiated": 1},
        {"topic": "topic_label"},
    ),
    Metric("total_sent_messages", "Sends that completed.", {"send_completed": 1}),
    Metric("total_error_messages_sent", "Sends that failed.", {"send_error": 1}),
    Metric(
        "assignment_operations",
        "Partition assignments, by outcome.",
        {"assignment_completed": 1, "assignment_error": 1},
        {"operation": "operation"},
    ),
    Metric(
        "http_status_codes",
        "Web responses, by status code.",
        {"web_request_end": 1},
        {"status_code": "status_code"},
    ),
    Metric("kpi", "Customer hits.", {"customer_hit": 1}),
)

NAMED_COUNTS = Metric(
    "metrics_by_name",
    "Counts that the application keeps under its own names.",
    {"count": 1},
    {"metric": "item_name"},
    measure="n",
)
END_OFFSETS = Metric(
    "topic_partition_end_offset",
    "The last reported end offset of each partition.",
    {"tp_end_offset": 1},
    PARTITION_LABELS,
    measure="msg_offset",
    keeps_last=True,
)
IN_FLIGHT_GAUGES = (
    Metric(
        "active_messages",
        "Messages received and not yet acknowledged.",
        {"message_in": 1, "message_out": -1},
    ),
    Metric(
        "total_active_events",
        "Events being processed.",
        {"event_in": 1, "event_out": -1},
    ),
)

GAUGES = (
    *IN_FLIGHT_GAUGES,
    Metric(
        "total_rebalances",
        "Rebalances that started and have not returned.",
        {"rebalance_start": 1, "rebalance_return": -1},
    ),
    Metric(
        "total_rebalances_recovering",
        "Rebalances that returned and have not ended.",
        {"rebalance_return": 1, "rebalance_end": -1},
    ),
    NAMED_COUNTS,
    Metric(
        "messages_received_per_topics_partition",
        "The last offset read from each partition.",
        {"message_in": 1},
        PARTITION_LABELS,
        measure="msg_offset",
        keeps_last=True,
    ),
    Metric(
        "topic_partition_offset_commited",
        "The last offset committed for each partition.",
        {"tp_commit": 1},
        PARTITION_LABELS,
        measure="msg_offset",
        keeps_last=True,
    ),
    END_OFFSETS,
)


def _latency_metric(name: str, description: str, *kinds: str) -> Metric:
    return Metric(
        name,
        f"Milliseconds {description}.",
        dict.fromkeys(kinds, 1),
        measure="duration_ms",
    )


HISTOGRAMS = (
    _latency_metric("events_runtime_ms", "spent on an event", "event_out"),
    _latency_metric(
        "producer_send_latency", "until a send completed", "send_completed"
    ),
    _latency_metric("producer_error_send_latency", "until a send failed", "send_error"),
    _latency_metric(
        "assign_latency", "spent assigning", "assignment_completed", "assignment_error"
    ),
    _latency_metric(
        "revalance_done_consumer_latency",
        "until a rebalance returned",
        "rebalance_return",
    ),
    _latency_metric(
        "revalance_done_latency", "until a rebalance ended", "rebalance_end"
    ),
    _latency_metric("http_latency", "spent on a web request", "web_request_end"),
    _latency_metric("consumer_commit_latency", "spent on a commit", "commit_completed"),
)

BUILT_IN_METRICS = Catalog(COUNTERS, GAUGES, HISTOGRAMS)

# The default bucket bounds of the Prometheus client libraries. +Inf is always added.
DEFAULT_BUCKET_BOUNDS = (
    0.005,
    0.01,
    0.025,
    0.05,
    0.075,
    0.1,
    0.25,
    0.5,
    0.75,
    1.0,
    2.5,
    5.0,
    7.5,
    10.0,
)
