"""Group earthquakes into sequences using single-linkage clustering in space and time.

An earthquake swarm has too many close pairs to enumerate. Events are therefore bucketed into grid
cells small enough that all events in a cell are linked, so it is enough to check whether any link
connects two neighbouring cells. Their bounding boxes, or one event from each, usually decide this.
Otherwise, sparse cell pairs are compared event by event, and dense pairs that are not already
connected are bisected along every axis and checked again. The result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from millrace.functions.geo import (
    AXES,
    chord_length,
    is_valid_coordinate,
    squared_norm,
    to_unit_vector,
)
from millrace.functions.numbers import floor_div
from millrace.functions.times import MILLISECOND
from millrace.operators.graphs import connected_components
from millrace.operators.joins import salted_lookup_join
from millrace.session import materialize, materialize_with_count, materialize_measured

# Cells are joined within blocks of this many cells per axis, which bounds the rows per join key.
CELLS_PER_BLOCK = 8
# A cell's diagonal is the distance threshold, so a link crosses at most two cell borders per axis.
NEIGHBOUR_RADIUS_CELLS = 2
# After this many bisections a box is narrower than the precision of its coordinates.
MAX_SPLIT_DEPTH = 48


@dataclass(frozen=True)
class LinkageConfig:
    """Distance and time thresholds for links, and the pair limit for brute-force box comparison."""

    distance_km: float = 10.0
    time: timedelta = timedelta(hours=1)
    direct_pairs: int = 1_024

    @property
    def time_ms(self) -> int:
        """The time threshold in milliseconds, matching the unit of event times."""
        return self.time // MILLISECOND

    def reaches(self, offsets: list[Column]) -> Column:
        """Return whether an offset between unit vectors is within the distance threshold."""
        return squared_norm(offsets) <= chord_length(self.distance_km) ** 2

    def links(self, left: Column, right: Column) -> Column:
        """Return whether two events, given as structs of time and unit vector, are linked."""
        is_within_time = F.abs(left["time_ms"] - right["time_ms"]) <= self.time_ms
        return is_within_time & self.reaches(
            [left[axis] - right[axis] for axis in AXES]
        )

    def box(self, depth: int) -> Column:
        """Return the id of an event's box after ``depth`` bisections. Depth 0 is its grid cell."""
        cell_size = chord_length(self.distance_km) / math.sqrt(3) * (1 - 1e-9)
        time = col("time_ms")
        positions = {axis: col(axis) / cell_size for axis in AXES}
        positions["phase"] = pmod(time, lit(self.time_ms)) / self.time_ms
        return struct(
            floor_div(time, self.time_ms).alias("period"),
            *[floor(value * 2**depth).alias(name) for name, value in positions.items()],
        )


def sequences(events: DataFrame, config: LinkageConfig = LinkageConfig()) -> DataFrame:
    """Return the sequence id (minimum event id) and size for each event with a location and time."""
    latitude = col("latitude")
    longitude = col("longitude")
    points, point_count = materialize_with_count(
        events.filter(
            is_valid_coordinate(latitude, longitude) & col("time_ms").isNotNull()
        )
        .withColumns(to_unit_vector(latitude, longitude))
        .select("event_id", "time_ms", *AXES, config.box(0).alias("box"))
    )
    cells = materialize(
        points.groupBy("box").agg(
            F.min("event_id").alias("node"), *_bounding_box_aggregates()
        )
    )
    labelled_cells = cells.select("box", "node", "size", col("node").alias("component"))
    for mapping in _iter_component_mappings(
        _find_neighbour_pairs(cells), points, config
    ):
        labelled_cells = materialize(
            salted_lookup_join(
                labelled_cells,
                mapping.toDF("component", "into"),
                ["component"],
                "node",
                point_count,
            ).select(
                "box", "node", "size", coalesce("into", "component").alias("component")
            )
        )
    sequence_stats = labelled_cells.groupBy("component").agg(
        F.min("node").alias("sequence_id"), F.sum("size").alias("sequence_size")
    )
    cell_sequences = salted_lookup_join(
        labelled_cells, sequence_stats, ["component"], "node", point_count
    )
    event_sequences = salted_lookup_join(
        points, cell_sequences, ["box"], "event_id", point_count
    )
    return event_sequences.select("event_id", "sequence_id", "sequence_size")


def _bounding_box_aggregates() -> list[Column]:
    axes = ("time_ms", *AXES)
    return [
        count("*").alias("size"),
        struct(*[F.min(axis).alias(axis) for axis in axes]).alias("low"),
        struct(*[F.max(axis).alias(axis) for axis in axes]).alias("high"),
        F.min(struct(*axes)).alias("first"),
        F.max(struct(*axes)).alias("last"),
    ]


def _box_summary_struct() -> Column:
    return struct("box", "size", "low", "high", "first", "last")


def _find_neighbour_pairs(cells: DataFrame) -> DataFrame:
    """Return each pair of nearby cells once, as nodes ``a`` and ``b`` and boxes ``p`` and ``q``."""

    def block_index(axis: str, shift: int = 0) -> Column:
        return floor_div(col("box")[axis] + shift, CELLS_PER_BLOCK)

    period = col("box.period")
    left_cells = cells.select(
        col("node").alias("a"),
        _box_summary_struct().alias("p"),
        period.alias("period"),
        *[block_index(axis).alias(axis) for axis in AXES],
    )
    right_cells = cells.withColumn("period", explode(array(period - 1, period)))
    for axis in AXES:
        nearby_blocks = sequence(
            block_index(axis, -NEIGHBOUR_RADIUS_CELLS),
            block_index(axis, NEIGHBOUR_RADIUS_CELLS),
        )
        right_cells = right_cells.withColumn(axis, explode(nearby_blocks))
    right_cells = right_cells.select(
        col("node").alias("b"), _box_summary_struct().alias("q"), "period", *AXES
    )
    pairs = left_cells.join(right_cells, ["period", *AXES]).filter(
        col("p.box") < col("q.box")
    )
    return pairs.select("a", "b", "p", "q")


def _iter_component_mappings(
    pairs: DataFrame, points: DataFrame, config: LinkageConfig
) -> Iterator[DataFrame]:
    """Yield ``(node, component)`` mappings that, applied in order, merge cells with linked events.

    Yields at most two. If the connected components of the already known links were computed to
    prune dense pairs, they are yielded first, and only the edges between them remain to be merged.
    """

    def axis_distance(axis: str, bound: str, other_bound: str) -> Column:
        field = f"{bound}.{axis}"
        other_field = f"{other_bound}.{axis}"
        return expr(
            f"greatest(p.{field} - q.{other_field}, q.{field} - p.{other_field}, 0)"
        )

    may_link = config.reaches([axis_distance(axis, "low", "high") for axis in AXES])
    may_link &= axis_distance("time_ms", "low", "high") <= config.time_ms
    # If even the farthest corners are within range, the two events closest in time are linked.
    must_link = config.reaches([axis_distance(axis, "high", "low") for axis in AXES])
    must_link |= config.links(col("p.last"), col("q.first"))
    is_sparse = col("p.size").cast("double") * col("q.size") <= config.direct_pairs
    is_unresolved = col("finding") != "linked"
    unresolved_boxes = {side: when(is_unresolved, col(side)) for side in "pq"}

    edge_dfs = []
    for depth in range(MAX_SPLIT_DEPTH + 1):
        pair_status = (
            when(must_link, "linked")
            .when(is_sparse | (depth == MAX_SPLIT_DEPTH), "sparse")
            .otherwise("crowded")
        )
        pairs, metrics = materialize_measured(
            pairs.filter(may_link)
            .withColumn("finding", pair_status)
            .withColumns(unresolved_boxes),
            crowded=count_if(col("finding") == "crowded"),
        )
        linked_pairs = pairs.filter(~is_unresolved).select("a", "b")
        unresolved_pairs = pairs.filter(is_unresolved)
        if metrics["crowded"]:
            components = connected_components(linked_pairs)
            unresolved_pairs = _filter_unmerged_pairs(unresolved_pairs, components)
        if metrics["crowded"] and not depth:
            yield components
        else:
            edge_dfs.append(linked_pairs)
        edge_dfs.append(
            _find_linked_pairs(
                unresolved_pairs.filter(col("finding") == "sparse"), points, config
            )
        )
        dense_pairs = unresolved_pairs.filter(col("finding") == "crowded")
        if not metrics["crowded"] or dense_pairs.isEmpty():
            break
        pairs, points = _split_box_pairs(dense_pairs, points, config.box(depth + 1))
    yield connected_components(reduce(DataFrame.unionByName, edge_dfs))


def _filter_unmerged_pairs(pairs: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each node with its component id and keep the pairs that span two components."""
    for node_column in "ab":
        pairs = pairs.join(
            components.toDF(node_column, "component"), node_column, "left"
        )
        pairs = pairs.withColumn(node_column, coalesce("component", node_column)).drop(
            "component"
        )
    return materialize(pairs.filter(col("a") != col("b")))


def _find_linked_pairs(
    pairs: DataFrame, points: DataFrame, config: LinkageConfig
) -> DataFrame:
    """Compare sparse box pairs event by event and return those with at least one link."""
    box_points = points.select("box", struct("time_ms", *AXES))
    return (
        pairs.join(box_points.toDF("p_box", "one"), col("p.box") == col("p_box"))
        .join(box_points.toDF("q_box", "other"), col("q.box") == col("q_box"))
        .filter(config.links(col("one"), col("other")))
        .select("a", "b")
    )


def _split_box_pairs(
    pairs: DataFrame, points: DataFrame, child_box_id: Column
) -> tuple[DataFrame, DataFrame]:
    """Expand box pairs into pairs of their child boxes, keeping only the events in those boxes."""
    parent_boxes = pairs.select(
        explode(array("p.box", "q.box")).alias("box")
    ).distinct()
    points = materialize(
        points.join(parent_boxes, "box", "left_semi").select(
            "time_ms", *AXES, col("box").alias("parent"), child_box_id.alias("box")
        )
    )
    child_boxes = (
        points.groupBy("parent", "box")
        .agg(*_bounding_box_aggregates())
        .select("parent", _box_summary_struct())
    )
    pairs = (
        pairs.select(
            "a", "b", col("p.box").alias("p_parent"), col("q.box").alias("q_parent")
        )
        .join(child_boxes.toDF("p_parent", "p"), "p_parent")
        .join(child_boxes.toDF("q_parent", "q"), "q_parent")
    )
    return pairs.select("a", "b", "p", "q"), points
