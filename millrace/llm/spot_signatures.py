"""Document fingerprints from spot signatures (Theobald et al., "SpotSigs", 2008).

A spot signature is a stop word (the anchor) plus a short chain of the content words after it. Stop
words are frequent in prose but rare in navigation and advertising, so the signatures capture a
page's main content rather than its boilerplate. Only built-in Spark functions are used.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    explode,
    expr,
    floor,
    get,
    lit,
    log,
    lower,
    regexp_extract_all,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from millrace.llm.columns import let, row_key, hash128, with_struct_fields
from millrace.llm.set_join import (
    CELL_KEY,
    ExactDuplicateGroups,
    CandidateCells,
    validate_percent,
)
from millrace.llm.staging import store

# Stop words by language: articles, conjunctions, prepositions and auxiliary verbs.
COMMON_WORDS = {
    "en": "a an and are as at be by for from had has have in is it of on or that the this to was "
    "were will with",
    "de": "als auch auf das dem den der des die ein eine f\u00fcr im in ist mit nicht sich und von zu",
    "es": "al como con de del el en es la las lo los no para por que se su un una y",
    "fr": "au avec dans de des du en est et la le les par pas pour que qui sur un une",
}
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
SIGNATURE_BITS = 48


@dataclass(frozen=True)
class SpotSignatures:
    """Extract signatures of ``chain`` content words, spaced ``distance`` apart, after each anchor."""

    anchors: tuple[str, ...] = tuple(
        sorted(set(" ".join(COMMON_WORDS.values()).split()))
    )
    chain: int = 2
    distance: int = 1

    def of(self, text: Column) -> Column:
        """Return the text's distinct signature hashes as a non-empty array in ascending order.

        Case and punctuation are ignored, and chains are truncated at the end of the text. If no
        anchor is followed by a content word, as in a list or an unsupported language, every word
        starts a chain. A text with no words gets its own hash as its only signature. Null is
        treated as an empty string.
        """
        text = coalesce(text, lit(""))

        def build_signatures(words: Column) -> Column:
            content_words = F.filter(words, lambda word: ~word.isin(*self.anchors))
            anchored = let(content_words, lambda bound: self._anchored(words, bound))
            unanchored = transform(
                words, lambda word, idx: self._hash(word, words, idx + 1)
            )
            return _default_if_empty(
                anchored, _default_if_empty(unanchored, array(_hash_signature(text)))
            )

        words = regexp_extract_all(lower(text), lit(WORD_PATTERN), 0)
        return sort_array(array_distinct(let(words, build_signatures)))

    def fingerprint(self, docs: DataFrame) -> DataFrame:
        """Add a ``signatures`` array column and its string representation, ``fingerprint``."""
        signatures_df = with_struct_fields(
            docs, struct(self.of(col("text")).alias("signatures"))
        )
        return signatures_df.withColumn(
            "fingerprint", format_signatures(col("signatures"))
        )

    def groups(
        self, docs: DataFrame, percent: int = 80, block_seats: int = 64
    ) -> DataFrame:
        """Cluster near-duplicates, returning ``doc_id``, ``n_signatures`` and ``component_id`` per row.

        ``component_id`` is the minimum id in the row's connected component, where edges link pairs
        with a Jaccard similarity of at least ``percent`` percent. The result is exact. It is null
        only if the component has no non-null id. Null and empty texts are all treated as
        duplicates. ``block_seats`` limits the work per task and does not affect the results.
        """
        validate_percent(percent)
        keyed_df = docs.select(
            col("doc_id").cast("long"), row_key().alias("key"), "text"
        )
        members_df, metrics = store(
            self.fingerprint(keyed_df).select(
                "doc_id",
                "key",
                hash128("signatures").alias("set_key"),
                F.size("signatures").cast("long").alias("size"),
            )
        )
        duplicates = ExactDuplicateGroups(members_df, metrics["count"])
        sets_df = self.fingerprint(duplicates.texts_of(duplicates.classes, docs))
        sets_df = sets_df.selectExpr("set_no", "size", "signatures AS items")
        edges_df = CandidateCells(sets_df, percent, block_seats).connections(
            lambda df: _find_similar_pairs(df, percent)
        )
        return duplicates.groups(edges_df).selectExpr(
            "doc_id", "size AS n_signatures", "component_id"
        )

    def _anchored(self, words: Column, content_words: Column) -> Column:
        anchor_indices = transform(
            words, lambda word, idx: when(word.isin(*self.anchors), idx)
        )

        def build_signature(anchor_idx: Column, num_prior_anchors: Column) -> Column:
            start_idx = anchor_idx - num_prior_anchors
            return when(
                start_idx < F.size(content_words),
                self._hash(words[anchor_idx], content_words, start_idx),
            )

        return _drop_nulls(transform(_drop_nulls(anchor_indices), build_signature))

    def _hash(self, anchor: Column, content_words: Column, start_idx: Column) -> Column:
        offsets = range(self.distance - 1, self.chain * self.distance, self.distance)
        return _hash_signature(
            anchor, *(get(content_words, start_idx + offset) for offset in offsets)
        )


def format_signatures(signatures: Column) -> Column:
    """Format signatures as a space-separated string of hexadecimal values."""
    return array_join(transform(signatures, lambda signature: F.hex(signature)), " ")


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two signature sets."""
    total_size = F.size(left) + F.size(right)
    return let(
        F.size(array_intersect(left, right)),
        lambda overlap: overlap / (total_size - overlap),
    )


def length_partition(size: Column, percent: int) -> Column:
    """Bucket set sizes into bands wide enough that similar sets fall in the same or adjacent bands."""
    return floor(log(size) / math.log(100.5 / percent))


def _find_similar_pairs(cells_df: DataFrame, percent: int) -> DataFrame:
    """Find similar pairs per cell, comparing each set only with larger ones in its band or the next."""
    banded_df = cells_df.select(
        *CELL_KEY,
        length_partition(col("size"), percent).alias("band"),
        struct("size", "set_no", "block", "items").alias("short"),
    )
    probe_df = banded_df.withColumn("band", explode(array("band", col("band") + 1)))
    threshold_sql = f"{percent} * (short.size + long.size)"
    # CASE short-circuits: each branch is evaluated only if no earlier one ruled out the pair.
    is_match = expr(f"""CASE
            WHEN (short.size, short.set_no) >= (long.size, long.set_no) THEN false
            WHEN short.block = long.block AND low_block != high_block THEN false
            WHEN {100 + percent} * least(size(short.items), size(long.items)) < {threshold_sql} THEN false
            ELSE {100 + percent}L * size(array_intersect(short.items, long.items)) >= {threshold_sql}
        END""")
    return (
        probe_df.join(banded_df.withColumnRenamed("short", "long"), [*CELL_KEY, "band"])
        .filter(is_match)
        .selectExpr(
            "leader",
            "if(long.set_no = leader, short.set_no, long.set_no) AS a",
            "if(long.set_no = leader, long.set_no, short.set_no) AS b",
        )
    )


def _hash_signature(*parts: Column) -> Column:
    return shiftrightunsigned(xxhash64(*parts), 64 - SIGNATURE_BITS)


def _drop_nulls(values: Column) -> Column:
    return F.filter(values, lambda value: value.isNotNull())


def _default_if_empty(values: Column, fallback: Column) -> Column:
    return let(values, lambda bound: when(F.size(bound) > 0, bound).otherwise(fallback))
