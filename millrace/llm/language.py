"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is parsed into the longest phrases that occur in a language's training text. The better the
language fits, the fewer phrases are needed. Each phrase costs the bits needed to encode an offset
into the training text, which makes languages with different amounts of training data comparable.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, zeroifnull

from millrace.llm import batches, suffix_automaton
from millrace.llm.columns import let, with_struct_fields
from millrace.llm.staging import sample_per_label, store

UNDETERMINED = "und"
AUTOMATA_SCHEMA = "lang string, size bigint, table binary"
MAX_MODEL_BYTES = 512 * 1024 * 1024
# Per-phrase cost on top of the offset: the phrase length, or the literal byte if nothing matched.
LENGTH_BITS = 8
# Phrase counts are noisy, so it takes this many bits of difference to double a language's odds.
BITS_PER_DOUBLING = 8


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier holding each language's training text size and packed suffix automaton."""

    automata: Mapping[str, tuple[int, np.ndarray]]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        texts_per_language: int = 1_000,
        source_bytes: int = 128 * 1024,
    ) -> LanguageModel:
        """Train on ``text`` and ``lang``, skipping rows with a null in either or with no letters.

        Each language uses at most ``texts_per_language`` distinct texts. They contribute equal
        excerpts totaling about ``source_bytes``, each at an offset determined by the text's hash.
        """
        valid_df = train_df.filter(col("text").rlike(r"\p{L}")).selectExpr(
            "lang AS label", "text"
        )

        def build_automaton(texts: pa.Table) -> pa.Table:
            source = _sample_excerpts(texts.sort_by("draw"), source_bytes)
            table = suffix_automaton.build_packed_automaton(source).tobytes()
            return pa.table(
                {"lang": texts["label"][:1], "size": [len(source)], "table": [table]}
            )

        sample = sample_per_label(valid_df, texts_per_language)
        return cls._collected(
            sample.groupBy("label").applyInArrow(build_automaton, AUTOMATA_SCHEMA)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load a saved model from ``path``."""
        return cls._collected(spark.read.parquet(path).select("lang", "size", "table"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a new Parquet table with one row per language."""
        rows = [
            (lang, size, table.tobytes())
            for lang, (size, table) in self.automata.items()
        ]
        spark.createDataFrame(rows, AUTOMATA_SCHEMA).write.parquet(path)

    @classmethod
    def _collected(cls, model_df: DataFrame) -> LanguageModel:
        model_df, metrics = store(
            model_df, size=zeroifnull(F.sum(octet_length("table")))
        )
        if metrics["size"] > MAX_MODEL_BYTES:
            raise ValueError(
                f"{metrics['count']} languages need a smaller source_bytes"
            )
        return cls(
            {
                row["lang"]: (row["size"], np.frombuffer(row["table"], np.uint32))
                for row in sorted(model_df.collect())
            }
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Classify each full text and add ``lang_pred``, ``score`` and ``bits_per_byte``.

        The score ranges from 0 to 1. It is the top language's normalized odds times the fraction
        of bytes that extend a phrase, so it is low for ambiguous texts and for unknown languages.
        Ties go to the first language by name. A text that is null or has no letters gets ``und``,
        score 0 and null ``bits_per_byte``, as does every text if the model has no languages.
        """
        return with_struct_fields(docs, self._verdict(docs))

    def keep_identified(self, docs: DataFrame, min_score: float = 0.3) -> DataFrame:
        """Keep documents whose language is identified with at least ``min_score``, unchanged."""

        def is_identified(prediction: Column) -> Column:
            return (prediction["lang_pred"] != UNDETERMINED) & (
                prediction["score"] >= min_score
            )

        return docs.filter(let(self._verdict(docs), is_identified))

    def _verdict(self, docs: DataFrame) -> Column:
        automata_bc = docs.sparkSession.sparkContext.broadcast(dict(self.automata))
        schema = "lang_pred string, score double, bits_per_byte double"
        return batches.apply_to_text(
            lambda texts: _detect_languages(texts, automata_bc.value), schema
        )


def normalize_letters(texts: pa.Array) -> pa.Array:
    """Lowercase texts and collapse each run of non-letter characters into a single space."""
    lowered = pc.utf8_lower(texts.fill_null(""))
    return pc.replace_substring_regex(lowered, r"[^\pL\pM]{2,}|[^\pL\pM ]", " ")


def _sample_excerpts(texts: pa.Table, byte_budget: int) -> bytes:
    """Concatenate equal-sized excerpts, reallocating short texts' unused budget to longer ones."""
    normalized = (
        normalize_letters(texts["text"].combine_chunks()).cast(pa.binary()).to_pylist()
    )
    samples = sorted(
        zip(normalized, texts["draw"].to_pylist()), key=lambda pair: len(pair[0])
    )
    excerpts = []
    for i, (text, sample_hash) in enumerate(samples):
        length = min(len(text), max(byte_budget // (len(samples) - i) - 1, 0))
        start = sample_hash % (len(text) - length + 1)
        excerpts.append(text[start : start + length] + b" ")
        byte_budget -= length + 1
    return b"".join(excerpts)


def _detect_languages(
    texts: pa.Array, automata: Mapping[str, tuple[int, np.ndarray]]
) -> list[pa.Array]:
    num_texts = len(texts)
    if not automata:
        return [
            pa.repeat(UNDETERMINED, num_texts),
            pa.repeat(0.0, num_texts),
            pa.nulls(num_texts),
        ]
    data, offsets = batches.flatten_bytes(normalize_letters(texts))
    blocks = suffix_automaton.TextBlocks(data, offsets)
    lengths = np.maximum(np.diff(offsets), 1)
    phrase_counts = np.stack(
        [blocks.phrases(table) for _, table in automata.values()], axis=1
    )
    bits = phrase_counts * (
        np.log2([size for size, _ in automata.values()]) + LENGTH_BITS
    )
    best_indices = bits.argmin(axis=1)
    min_bits = bits.min(axis=1)
    odds = np.exp2((min_bits[:, None] - bits) / BITS_PER_DOUBLING)
    scores = (
        1 - phrase_counts[np.arange(num_texts), best_indices] / lengths
    ) / odds.sum(axis=1)
    has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
    return [
        pc.if_else(
            has_letter, pa.array(list(automata)).take(best_indices), UNDETERMINED
        ),
        pc.if_else(has_letter, scores, 0.0),
        pc.if_else(has_letter, min_bits / lengths, None),
    ]
