"""Shared steps of exact Jaccard joins: deduplicating identical sets and generating candidates.

Thresholds are integer percentages, so pairs exactly at the threshold are not affected by rounding.
This module uses only the DataFrame API.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    shiftleft,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from millrace.llm.columns import row_key
from millrace.llm.staging import materialize_for_join, store
from millrace.operators.graphs import connected_components
from millrace.operators.joins import salted_lookup_join

# Set items are hashes of at most this many bits. The higher bits order items by frequency.
ITEM_BITS = 58
# Each set uses one slot of block capacity (``seats``), plus one per this many items.
ITEMS_PER_SLOT = 2_000

CELL_KEY = ("leader", "low_block", "high_block")


class ExactDuplicateGroups:
    """Groups of documents with identical sets, so that a join compares each distinct set once.

    ``members`` holds materialized rows of ``doc_id``, the row ``key``, ``set_key`` and ``size``.
    ``classes`` holds the first member of each distinct non-empty set, numbered in ``doc_id`` order.
    """

    def __init__(self, members: DataFrame, count: int) -> None:
        first_member = F.min(struct(isnull("doc_id"), "doc_id", "key")).alias("first")
        self.members = members.select("doc_id", "key", "set_key", "size")
        self._count = count
        self.classes, _ = store(
            self.members.filter("size > 0")
            .groupBy("set_key", "size")
            .agg(first_member)
            .orderBy("first")
            .select("set_key", "size", "first.doc_id", "first.key")
            .withColumn("set_no", monotonically_increasing_id())
        )

    @staticmethod
    def texts_of(classes: DataFrame, docs: DataFrame) -> DataFrame:
        """Return the ``set_no``, ``size`` and a representative ``text`` for each given class."""
        class_keys = materialize_for_join(classes.select("key", "set_no", "size"))
        texts = docs.select(row_key().alias("key"), "text").join(class_keys, "key")
        return texts.distinct().drop("key")

    def groups(self, edges: DataFrame) -> DataFrame:
        """Assign each member to a connected component, given edges ``(a, b)`` between classes.

        ``copy_of`` is the smallest ID in the member's class, ``component_id`` is the smallest in
        its component, and ``is_first`` marks the component's representative document. Each
        document with an empty set forms its own component.
        """
        components = connected_components(edges).toDF("set_no", "root")
        roots = self.classes.selectExpr(
            "set_no AS root", "doc_id AS root_id", "key AS root_key"
        )
        assignments, metrics = store(
            self.classes.join(components, "set_no", "left").selectExpr(
                "set_key",
                "set_no",
                "doc_id AS copy_of",
                "coalesce(root, set_no) AS root",
            )
        )
        class_roots, _ = store(
            salted_lookup_join(assignments, roots, ["root"], "set_no", metrics["count"])
        )
        return salted_lookup_join(
            self.members, class_roots, ["set_key"], "doc_id", self._count
        ).selectExpr(
            "doc_id",
            "key",
            "size",
            "if(size = 0, doc_id, copy_of) AS copy_of",
            "if(size = 0, doc_id, root_id) AS component_id",
            "size = 0 OR key = root_key AS is_first",
        )

    def link_counts(self, edges: DataFrame) -> DataFrame:
        """Return each member's degree as ``n_links``, given distinct edges ``(a, b)`` between classes."""
        class_sizes = (
            self.members.groupBy("set_key").count().join(self.classes, "set_key")
        )
        neighbors = edges.selectExpr("stack(2, a, b, b, a) AS (set_no, partner)")
        class_degrees, _ = store(
            neighbors.union(self.classes.select("set_no", "set_no"))
            .join(class_sizes.selectExpr("set_no AS partner", "count"), "partner")
            .groupBy("set_no")
            .agg((F.sum("count") - 1).alias("n_links"))
            .join(self.classes.select("set_no", "set_key"), "set_no")
        )
        member_degrees = salted_lookup_join(
            self.members, class_degrees, ["set_key"], "doc_id", self._count
        )
        return member_degrees.select("doc_id", zeroifnull("n_links").alias("n_links"))


class CandidateCells:
    """Bounded-size candidate cells, such that any two sets that meet the threshold share a cell.

    Uses prefix filtering (Bayardo et al., 2007): with items sorted by ascending frequency, two
    similar sets must share an item in their prefixes. Each prefix item selects one of its sets as
    leader, and a set is assigned to the bucket of each of its items' leaders. Near-duplicates mostly
    share a leader, so a set is shuffled to a few buckets rather than once per item.

    Each bucket is split into blocks of about ``block_seats`` sets. A cell is one block or a pair of
    blocks. Its rows have the ``CELL_KEY`` columns, ``block``, ``set_no``, ``size`` and ``items``:
    the items shared with at least one other set, in the global order.
    """

    def __init__(self, sets: DataFrame, percent: int, block_seats: int) -> None:
        self._block_seats = block_seats
        min_overlap = expr(f"(size * {percent} + 99) div 100")
        self._sets, metrics = store(
            _sort_items_by_frequency(sets)
            .withColumn("reach", (size("items") - min_overlap + 1).cast("int"))
            .filter("reach > 0"),
            reach=zeroifnull(F.sum("reach")),
        )
        postings = self._sets.select(
            "set_no",
            (col("size") - size("items")).alias("n_own"),
            (1 + size("items") / ITEMS_PER_SLOT).alias("seats"),
            explode(F.slice("items", 1, col("reach"))).alias("item"),
        )
        # The set with the fewest unique items is most likely the source of its near-duplicates.
        leader = F.min(struct("n_own", "set_no"))["set_no"].alias("leader")
        leaders = (
            postings.groupBy("item")
            .agg(leader, F.count("*").alias("n"))
            .filter("n > 1")
        )
        assignments = salted_lookup_join(
            postings, store(leaders.drop("n"))[0], ["item"], "set_no", metrics["reach"]
        )
        self._circles, _ = store(
            assignments.select("leader", "set_no", "seats").dropna().distinct()
        )

    def all_cells(self) -> DataFrame:
        """Return cells such that every similar pair appears together in at least one."""
        return self._block_pairs(self._circles.withColumn("settled", lit(False)))

    def connections(self, find_edges: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Return edges ``(a, b)`` with the same connectivity as all similar pairs, at far lower cost.

        ``find_edges`` maps cells to edges ``(leader, a, b)`` that span each cell's similar pairs.
        Each block is first compared with its leader. Sets with an edge whose ``b`` is the leader are
        marked ``settled`` and are not compared with each other afterwards, so a large cluster of
        near-duplicates takes linear time.
        """
        blocks = self._in_blocks(self._circles.withColumn("settled", lit(False)))
        target_blocks = expr(
            "if(set_no = leader, sequence(0, n_blocks - 1), array(block))"
        )
        cells = blocks.withColumn("block", explode(target_blocks)).selectExpr(
            "leader", "block AS low_block", "block AS high_block", "block", "set_no"
        )
        edges, _ = store(find_edges(self._with_items(cells)))
        linked_to_leader = edges.filter("b = leader").selectExpr(
            "leader", "a AS set_no", "true AS settled"
        )
        multi_block_buckets, metrics = store(
            blocks.filter("n_blocks > 1 AND set_no != leader")
            .drop("settled")
            .join(linked_to_leader, ["leader", "set_no"], "left")
            .select("leader", "set_no", "seats", isnotnull("settled").alias("settled")),
            unsettled=count_if(~col("settled")),
        )
        if metrics["unsettled"]:
            edges = edges.unionByName(
                find_edges(self._block_pairs(multi_block_buckets))
            )
        return edges.select("a", "b")

    def _in_blocks(self, buckets: DataFrame) -> DataFrame:
        """Hash each set to a ``block``: in ``[n_open, n_blocks)`` if ``settled``, else ``[0, n_open)``."""

        def count_blocks(condition: Column) -> Column:
            total_slots = F.sum(when(condition, col("seats")).otherwise(0))
            return ceil(total_slots / self._block_seats).cast("int")

        n_open = count_blocks(~col("settled"))
        n_settled = count_blocks(col("settled"))
        block_counts = buckets.groupBy("leader").agg(
            n_open.alias("n_open"), (n_open + n_settled).alias("n_blocks")
        )
        block = expr(
            "if(settled, n_open, 0) + pmod(hash(set_no), if(settled, n_blocks - n_open, n_open))"
        )
        return buckets.join(materialize_for_join(block_counts), "leader").withColumn(
            "block", block
        )

    def _block_pairs(self, buckets: DataFrame) -> DataFrame:
        partner_block = explode(expr("sequence(0, if(settled, n_open, n_blocks) - 1)"))
        return self._with_items(
            self._in_blocks(buckets)
            .filter("n_open > 0")
            .withColumn("partner", partner_block)
            .selectExpr(
                "leader",
                "least(block, partner) AS low_block",
                "greatest(block, partner) AS high_block",
                "block",
                "set_no",
            )
        )

    def _with_items(self, cells: DataFrame) -> DataFrame:
        return cells.join(self._sets.drop("reach"), "set_no")


def validate_percent(percent: int) -> None:
    """Raise ``ValueError`` unless the threshold is an integer percentage from 1 to 100."""
    if percent not in range(1, 101):
        raise ValueError("the threshold is a whole percentage from 1 to 100")


def _sort_items_by_frequency(sets: DataFrame) -> DataFrame:
    """Return each set's shared items, sorted, with their log2 frequency encoded in the high bits."""
    sets, metrics = store(sets, items=zeroifnull(F.sum(size("items"))))
    items = sets.select("set_no", "size", explode("items").alias("item"))
    log_frequency = least(ceil(log2("count")), lit(2 ** (63 - ITEM_BITS) - 1))
    sort_key = (shiftleft(log_frequency, ITEM_BITS) + col("item")).alias("marked")
    shared_items, _ = store(
        items.groupBy("item").count().filter("count > 1").select("item", sort_key)
    )
    return (
        salted_lookup_join(
            items,
            shared_items.hint("shuffle_hash"),
            ["item"],
            "set_no",
            metrics["items"],
        )
        .filter("marked IS NOT NULL")
        .repartition("set_no")
        .groupBy("set_no", "size")
        .agg(sort_array(collect_list("marked")).alias("items"))
    )
