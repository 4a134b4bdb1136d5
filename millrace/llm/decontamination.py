"""Detect documents that contain benchmark test items, even if reordered or lightly edited.

A join on seeds (short word n-grams) finds candidate document-item pairs that share enough of them.
Greedy string tiling then measures how much of the item the document actually covers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    size,
    struct,
)
from pyspark.sql.types import StructType

from millrace.llm import batches
from millrace.llm.columns import row_key, sanitize_utf8, with_struct_fields
from millrace.llm.staging import join_as_struct, materialize_for_join, store
from millrace.llm.tiling import Tile, greedy_string_tiling
from millrace.llm.words import RaggedHashes, TokenizedTexts, distinct
from millrace.operators.joins import broadcast_if_small

# The bit filter prunes most corpus seeds before the join. Its size is capped at 32 MiB.
FILTER_BITS_PER_SEED = 256
MAX_FILTER_BITS = 2**28

PAIR_COLUMNS = ("key", "item_no", "item_id")
TILES_TYPE = pa.list_(pa.struct({name: pa.int32() for name in Tile._fields}))
TILING_SCHEMA = (
    "coverage double, tiles array<struct<item_word: int, doc_word: int, length: int>>"
)


@dataclass(frozen=True)
class Decontaminator:
    """Checks documents against a ``benchmark`` of any size with ``item_id`` and ``text`` columns.

    Words are case-insensitive alphanumeric sequences. A document is contaminated if tiles of at
    least ``min_match`` words cover ``min_coverage`` of an item's words, or if a single tile reaches
    ``long_match`` words. A document or item that is null or shorter than ``min_match`` words never
    matches. Items with identical text are deduplicated, keeping the smallest id.

    Rows are evaluated in place, so heavily duplicated texts cannot cause task skew.
    """

    benchmark: DataFrame
    min_match: int = 4
    min_coverage: float = 0.5
    long_match: int = 13

    def __post_init__(self) -> None:
        if not (0 < self.min_match <= self.long_match and 0 < self.min_coverage <= 1):
            raise ValueError(
                "need 0 < min_match <= long_match and 0 < min_coverage <= 1"
            )

    def flag(self, docs: DataFrame) -> DataFrame:
        """Add a ``contaminated`` flag and ``n_items``, the number of matching benchmark items.

        ``item_id``, ``coverage`` and ``tiles`` describe the item with the highest coverage, with
        ties broken by smallest id. A clean document has coverage 0 and nulls for the other two.
        """
        best = F.min(
            struct((-col("coverage")).alias("lack"), "item_id", "tiles")
        ).alias("best")
        matches = self._leaks(docs).distinct()
        summaries = matches.groupBy("key").agg(F.count("*").alias("n_items"), best)
        summaries = materialize_for_join(summaries, 32 * size("best.tiles"))
        joined, temp_col = join_as_struct(docs, row_key(), summaries)
        summary = col(temp_col)
        output_columns = {
            "contaminated": summary.isNotNull(),
            "n_items": coalesce(summary["n_items"], lit(0)),
            "item_id": summary["best"]["item_id"],
            "coverage": coalesce(-summary["best"]["lack"], lit(0.0)),
            "tiles": summary["best"]["tiles"],
        }
        return joined.withColumns(output_columns).drop(temp_col)

    def keep_clean(self, docs: DataFrame) -> DataFrame:
        """Filter out contaminated documents, leaving the remaining rows unchanged."""
        contaminated_keys = materialize_for_join(
            self._leaks(docs).groupBy("key").count()
        )
        return join_as_struct(docs, row_key(), contaminated_keys, "left_anti")[0]

    def _leaks(self, docs: DataFrame) -> DataFrame:
        """Pair each document ``key`` with every benchmark item that contaminates it."""
        items, _ = store(
            self.benchmark.groupBy("text")
            .agg(F.min("item_id").alias("item_id"))
            .select("item_id", "text", monotonically_increasing_id().alias("item_no"))
        )
        texts = docs.select(row_key().alias("key"), "text")
        candidates = materialize_for_join(self._candidates(texts, items))
        items = materialize_for_join(
            items.withColumnRenamed("text", "item_text"), octet_length("item_text")
        )
        pairs = texts.join(candidates, "key").join(items, "item_no")
        pairs = pairs.select(*PAIR_COLUMNS, sanitize_utf8(), sanitize_utf8("item_text"))
        min_match = self.min_match

        def tile_batches(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in record_batches:
                yield from (
                    _tile_pairs(batch[chunk], min_match)
                    for chunk in batches.parts(batch["text"])
                )

        schema = StructType(
            [*pairs.select(*PAIR_COLUMNS).schema, *StructType.fromDDL(TILING_SCHEMA)]
        )
        meets_coverage = col("coverage") >= self.min_coverage
        has_long_match = array_max("tiles.length") >= self.long_match
        return pairs.mapInArrow(tile_batches, schema).filter(
            meets_coverage | has_long_match
        )

    def _candidates(self, texts: DataFrame, items: DataFrame) -> DataFrame:
        """Return the ``key`` and ``item_no`` pairs that share enough seeds to possibly match."""
        ngram_offsets = range(self.min_match)

        def extract_item_seeds(chunk: pa.Array) -> list[pa.Array]:
            words = TokenizedTexts.alphanumeric(chunk).hashes()
            return [
                pa.array(np.diff(words.offsets)),
                _hashes_to_list_array(words.grams(ngram_offsets)),
            ]

        seed_struct = batches.apply_to_text(
            extract_item_seeds, "n_words int, seeds array<bigint>"
        )
        item_seeds, metrics = store(
            with_struct_fields(items, seed_struct)
            .select("item_no", "n_words", explode("seeds").alias("seed"))
            .groupBy("item_no", "n_words", "seed")
            .agg(F.count("*").alias("places"))
        )
        bit_filter = texts.sparkSession.sparkContext.broadcast(
            _build_bit_filter(item_seeds, metrics["count"])
        )

        def extract_filtered_seeds(chunk: pa.Array) -> list[pa.Array]:
            seeds = TokenizedTexts.alphanumeric(chunk).hashes().grams(ngram_offsets)
            bit_indices = (
                seeds.values & np.uint64(64 * len(bit_filter.value) - 1)
            ).view(np.int64)
            is_hit = (bit_filter.value[bit_indices >> 6] >> (bit_indices & 63)) & 1 == 1
            hits = RaggedHashes(
                seeds.values[is_hit], batches.lengths_to_offsets(is_hit)[seeds.offsets]
            )
            return [
                _hashes_to_list_array(
                    RaggedHashes.of_runs([distinct(row) for row in hits])
                )
            ]

        seeds = batches.apply_to_text(extract_filtered_seeds, "seeds array<bigint>")[
            "seeds"
        ]
        may_meet_coverage = (
            self.min_match * col("places") / col("n_words") >= self.min_coverage
        )
        may_have_long_match = col("places") > self.long_match - self.min_match
        return (
            texts.select("key", explode(seeds).alias("seed"))
            .join(broadcast_if_small(item_seeds, metrics["count"]), "seed")
            .groupBy("key", "item_no", "n_words")
            .agg(F.sum("places").alias("places"))
            .filter(may_meet_coverage | may_have_long_match)
            .select("key", "item_no")
        )


def _build_bit_filter(seeds: DataFrame, count: int) -> np.ndarray:
    """Build a bitset of 64-bit words, setting the bit indexed by each seed's low bits."""
    num_bits = min(
        1 << (FILTER_BITS_PER_SEED * max(count, 1)).bit_length(), MAX_FILTER_BITS
    )
    nonzero_words = (
        seeds.groupBy(expr(f"(seed & {num_bits - 1}) div 64").alias("place"))
        .agg(expr("bit_or(shiftleft(1L, int(seed & 63)))").alias("word"))
        .toArrow()
    )
    bitset = np.zeros(num_bits // 64, np.int64)
    bitset[nonzero_words["place"].to_numpy()] = nonzero_words["word"].to_numpy()
    return bitset


def _hashes_to_list_array(hashes: RaggedHashes) -> pa.Array:
    return batches.to_list_array(hashes.values.view(np.int64), hashes.offsets)


def _tile_pairs(pairs: pa.RecordBatch, min_match: int) -> pa.RecordBatch:
    items, docs = (
        TokenizedTexts.alphanumeric(pairs[name]).hashes()
        for name in ("item_text", "text")
    )
    tiles = [
        sorted(greedy_string_tiling(item, doc, min_match))
        for item, doc in zip(items, docs)
    ]
    covered_words = np.array(
        [sum(tile.length for tile in pair_tiles) for pair_tiles in tiles]
    )
    return (
        pairs.select(list(PAIR_COLUMNS))
        .append_column("coverage", pa.array(covered_words / np.diff(items.offsets)))
        .append_column("tiles", pa.array(tiles, TILES_TYPE))
    )
