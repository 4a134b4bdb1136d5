"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate documents with identical shingle sets.
2. Use corpus-wide counts to prune sets with too many shingles that occur in no other set.
3. Order the remaining sets by shingle frequency and partition them so similar sets share a cell.
4. Index each cell's sets in a prefix tree and probe it for similar pairs.

No step approximates or caps the results. Shingles are compared by 58-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, row_number

from millrace.llm import batches
from millrace.llm.columns import row_key, temp_column_name, with_struct_fields
from millrace.llm.prefix_tree import OrderedSets, PrefixTree
from millrace.llm.set_join import (
    CELL_KEY,
    ITEM_BITS,
    ExactDuplicateGroups,
    CandidateCells,
    validate_percent,
)
from millrace.llm.staging import store
from millrace.llm.words import RaggedHashes, TokenizedTexts, combine, distinct

# Step 2 samples this multiple of the maximum fraction of unshared shingles in a matching set.
PREFILTER_MARGIN = 1.75


class JaccardJoin:
    """Matches documents whose shingle sets satisfy ``100 * intersection >= percent * union``.

    Text is split on ASCII whitespace, with A to Z lowercased. A document's set contains its
    distinct n-grams of ``words`` words, or the whole sequence if it is shorter. A null, empty or
    blank text has an empty set and never matches. ``block_seats`` limits per-task memory and does
    not affect results.
    """

    def __init__(
        self, docs: DataFrame, words: int = 5, percent: int = 80, block_seats: int = 256
    ) -> None:
        validate_percent(percent)
        self.docs = docs
        self.words = words
        self.percent = percent
        self.block_seats = block_seats

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``copy_of`` for every row.

        ``component_id`` is the smallest id in the row's connected component, and ``copy_of`` is
        the smallest id with an identical set. Null ids sort last. Rows that share an id are
        evaluated independently.
        """
        return self._grouped.selectExpr(
            "doc_id", "size AS n_shingles", "component_id", "copy_of"
        )

    def keep_one_per_group(self) -> DataFrame:
        """Return the row with the smallest id in each group, unchanged and without duplicates."""
        key_col = temp_column_name()
        rank_col = temp_column_name()
        first_keys, _ = store(
            self._grouped.filter("is_first").select("key").distinct().toDF(key_col)
        )
        return (
            self.docs.withColumn(key_col, row_key())
            .withColumn(
                rank_col,
                row_number().over(Window.partitionBy(key_col).orderBy("doc_id")),
            )
            .filter(col(rank_col) == 1)
            .join(first_keys, key_col, "left_semi")
            .drop(key_col, rank_col)
        )

    def links(self) -> DataFrame:
        """Return matching pairs of distinct sets: ``doc_id``, a later ``other_id`` and ``jaccard``.

        The ids are ``copy_of`` values. A cluster of n near-duplicates can produce O(n^2) pairs, so
        prefer ``groups`` unless the pairs themselves are needed.
        """
        ids = self._copies.classes.select("set_no", "doc_id")
        pairs = self._pairs.join(ids.toDF("a", "doc_id"), "a")
        return pairs.join(ids.toDF("b", "other_id"), "b").select(
            "doc_id", "other_id", "jaccard"
        )

    def link_counts(self) -> DataFrame:
        """Return each row's ``doc_id`` and match count, ``n_links``. As expensive as ``links``."""
        return self._copies.link_counts(self._pairs)

    @cached_property
    def _pairs(self) -> DataFrame:
        percent = self.percent
        cells = self._meetings.all_cells().groupBy(*CELL_KEY)
        pairs = cells.applyInArrow(
            lambda cell: _build_all_edges(cell, percent),
            "a bigint, b bigint, jaccard double",
        )
        return store(pairs.distinct())[0]

    @cached_property
    def _members(self) -> tuple[DataFrame, int]:
        """Each row's set key, set size and shingles sampled for prefiltering, and the row count."""
        words = self.words
        hash_limit = np.uint64(
            min(PREFILTER_MARGIN * (101 - self.percent) / 100, 1) * 2**ITEM_BITS
        )

        def summarize_sets(texts: pa.Array) -> list[pa.Array]:
            sets = shingle_sets(texts, words)
            digests = np.frombuffer(
                b"".join(map(xxhash.xxh3_128_digest, sets)), np.int64
            )
            is_sampled = sets.values < hash_limit
            return [
                pa.StructArray.from_arrays(
                    [digests[::2], digests[1::2]], ["high", "low"]
                ),
                pa.array(np.diff(sets.offsets)),
                batches.to_list_array(
                    sets.values[is_sampled],
                    batches.lengths_to_offsets(is_sampled)[sets.offsets],
                ),
            ]

        schema = "set_key struct<high: bigint, low: bigint>, size bigint, covered array<bigint>"
        keyed_docs = self.docs.select(
            col("doc_id").cast("long"), row_key().alias("key"), "text"
        )
        members = with_struct_fields(
            keyed_docs, batches.apply_to_text(summarize_sets, schema)
        )
        members, metrics = store(members.drop("text"))
        return members, metrics["count"]

    @cached_property
    def _copies(self) -> ExactDuplicateGroups:
        return ExactDuplicateGroups(*self._members)

    def _candidates(self) -> DataFrame:
        """Return the exact-duplicate groups that may match another set.

        A matching set shares at least ``percent`` of its shingles. Unshared shingles are counted
        only within a hash range, which can only undercount, so there are no false negatives.
        """
        key_prefix = col("set_key.high").alias("tag")
        unshared_counts = (
            self._members[0]
            .select(key_prefix, explode("covered").alias("shingle"))
            .groupBy("shingle")
            .agg(F.min("tag").alias("tag"), F.max("tag").alias("other"))
            .filter("tag = other")
            .groupBy("tag")
            .agg(count("*").alias("n_own"))
        )
        # Sets whose keys collide in the high 64 bits are counted together, so keep all of them.
        return (
            self._copies.classes.select("*", key_prefix)
            .join(unshared_counts, "tag", "left")
            .withColumn("namesakes", count("*").over(Window.partitionBy("tag")))
            .filter(
                f"namesakes > 1 OR 100 * (size - coalesce(n_own, 0)) >= {self.percent} * size"
            )
        )

    @cached_property
    def _meetings(self) -> CandidateCells:
        words = self.words

        def extract_shingles(texts: pa.Array) -> list[pa.Array]:
            sets = shingle_sets(texts, words)
            return [batches.to_list_array(sets.values, sets.offsets)]

        texts = ExactDuplicateGroups.texts_of(self._candidates(), self.docs)
        sets = with_struct_fields(
            texts, batches.apply_to_text(extract_shingles, "items array<bigint>")
        )
        return CandidateCells(sets.drop("text"), self.percent, self.block_seats)

    @cached_property
    def _grouped(self) -> DataFrame:
        percent = self.percent

        def build_edges(cells: DataFrame) -> DataFrame:
            return cells.groupBy(*CELL_KEY).applyInArrow(
                lambda cell: _build_star_edges(cell, percent),
                "leader bigint, a bigint, b bigint",
            )

        return self._copies.groups(self._meetings.connections(build_edges))


def shingle_sets(texts: pa.Array, shingle_size: int) -> RaggedHashes:
    """Return each text's distinct shingle hashes in ascending order."""
    words = TokenizedTexts.between_spaces(texts).hashes()
    sets = []
    for doc_words, shingles in zip(words, words.grams(range(shingle_size))):
        if 0 < len(doc_words) < shingle_size:
            shingles = combine(doc_words[:, None])
        sets.append(distinct(shingles >> np.uint64(64 - ITEM_BITS)))
    return RaggedHashes.of_runs(sets)


def _find_matches(
    cell: pa.Table, percent: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Index a cell's high block and probe it with the low block, which may be the same block."""
    items, offsets = batches.flatten_lists(cell["items"].combine_chunks())
    sets = OrderedSets(items, offsets, cell["size"].to_numpy())
    blocks = np.where(
        100 * sets.lengths >= percent * sets.sizes, cell["block"].to_numpy(), -1
    )
    probes, indexed = (
        np.flatnonzero(blocks == cell[side][0].as_py()) for side in CELL_KEY[1:]
    )
    return PrefixTree(sets, indexed).matches(probes, percent)


def _build_star_edges(cell: pa.Table, percent: int) -> pa.Table:
    """Connect each matched set to its component's root: the leader, or else the smallest set id."""
    set_ids = cell["set_no"].to_numpy()
    leader = cell["leader"][0].as_py()
    labels = np.where(set_ids == leader, -1, set_ids)
    for indexed, probes, _ in _find_matches(cell, percent):
        matched_labels = np.append(labels[probes], labels[indexed])
        if matched_labels.min() < matched_labels.max():
            labels[np.isin(labels, matched_labels)] = matched_labels.min()
    roots = np.where(labels == -1, leader, labels)
    return pa.table({"leader": cell["leader"], "a": set_ids, "b": roots}).filter(
        set_ids != roots
    )


def _build_all_edges(cell: pa.Table, percent: int) -> pa.Table:
    set_ids = cell["set_no"].to_pylist()
    sizes = cell["size"].to_pylist()
    edges = []
    for indexed, probes, overlaps in _find_matches(cell, percent):
        for probe, intersection in zip(probes.tolist(), overlaps.tolist()):
            a, b = sorted((set_ids[indexed], set_ids[probe]))
            union = sizes[indexed] + sizes[probe] - intersection
            if a < b:
                edges.append({"a": a, "b": b, "jaccard": intersection / union})
    schema = pa.schema({"a": pa.int64(), "b": pa.int64(), "jaccard": pa.float64()})
    return pa.Table.from_pylist(edges, schema)
