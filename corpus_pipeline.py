"""Pipeline from raw documents to training token ids: filter, deduplicate, decontaminate, encode.

Each stage takes a session, the previous stage's output and the data directory. All stages but
the last preserve the input columns. Empty input produces empty output.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from millrace.llm.columns import text_or_empty
from millrace.llm.decontamination import Decontaminator
from millrace.llm.jaccard_join import JaccardJoin
from millrace.llm.language import LanguageModel
from millrace.llm.line_dedup import deduplicate_lines
from millrace.llm.queries import BENCHMARK, CORPUS, byte_bpe
from millrace.session import new_scratch_path
from millrace.sources.files import Location


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, have no letters, or match no language labelled in the corpus."""
    return LanguageModel.fit(CORPUS.read_in(spark, sf_dir)).keep_identified(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate three-line spans and drop any documents left blank."""
    return deduplicate_lines(docs).withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate group (80% Jaccard similarity on five-word shingles).

    Texts without words belong to no group and are kept. Duplicate rows are reduced to one.
    """
    return JaccardJoin(docs, words=5, percent=80).keep_one_per_group()


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain half of a benchmark item or 13 consecutive words from one.

    Null texts are kept.
    """
    return Decontaminator(BENCHMARK.read_in(spark, sf_dir)).keep_clean(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with byte-level BPE, adding ``n_tokens``, ``token_ids`` and ``round_trips``.

    ``round_trips`` is true if decoding the tokens reproduces the text. Null text is treated as
    empty and has no tokens.
    """
    encoded_df = byte_bpe(spark).encode(docs, decoded=True)
    round_trips = col("decoded_bytes") == text_or_empty().cast("binary")
    return encoded_df.withColumn("round_trips", round_trips).drop("decoded_bytes")


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``sf_dir``, checkpointing to Parquet in the shared scratch directory."""
    return run_checkpointed(spark, sf_dir, new_scratch_path(spark, "corpus_pipeline"))


def run_checkpointed(spark: SparkSession, sf_dir: str, folder: str) -> DataFrame:
    """Run all stages with checkpoints in ``folder``, resuming after the last completed stage.

    A completed stage writes a ``<name>.json`` manifest with its table name and document count.
    Each attempt writes a new table, so partial output from an interrupted run is never read. A
    checkpoint directory created for a different data directory is rejected, but changes within
    the data directory are not detected.
    """
    checkpoint_dir = Location(spark, folder)
    input_metadata = {"data": Location(spark, sf_dir).uri}
    if not (checkpoint_dir / "_input.json").claim(input_metadata):
        raise ValueError(f"{folder} holds a run over other data than {sf_dir}")
    docs = CORPUS.read_in(spark, sf_dir)
    for name, stage in STAGES:
        manifest_path = checkpoint_dir / f"{name}.json"
        if not manifest_path.exists():
            table_path = checkpoint_dir / f"{name}-{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(table_path.path)
            doc_count = spark.read.parquet(table_path.path).count()
            manifest_path.write_json({"table": table_path.name, "documents": doc_count})
        docs = spark.read.parquet(
            (checkpoint_dir / manifest_path.read_json()["table"]).path
        )
    return docs
