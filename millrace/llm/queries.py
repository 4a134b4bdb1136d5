"""Predefined queries that run each operator on a data directory's documents with default settings."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2, size
from tokenizers import Tokenizer

from millrace.llm import line_dedup, pseudonyms
from millrace.llm.byte_bpe import ByteBpe, read_ranks
from millrace.llm.decontamination import Decontaminator
from millrace.llm.jaccard_join import JaccardJoin
from millrace.llm.language import LanguageModel
from millrace.llm.spot_signatures import SpotSignatures
from millrace.llm.subwords import BroadcastTokenizer, resolve_vocabulary_path
from millrace.llm.token_records import TokenRecordDataset
from millrace.llm.toxicity import ToxicityModel
from millrace.session import new_scratch_path
from millrace.sources.tables import Table

CORPUS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
    spread_by="doc_id",
)
BENCHMARK = Table("benchmark", "item_id bigint, text string")
LABELS = Table("labels", "doc_id bigint, toxic bigint")

BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"
EOS_TOKEN_ID = 1

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_SETTING = "spark.millrace.pseudonymSecret"
DEMO_KEY = "a public key, for trial runs only"

log = logging.getLogger(__name__)


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded bytes."""
    docs = CORPUS.read_in(spark, data_dir)
    return (
        byte_bpe(spark)
        .encode(docs, packed=True, decoded=True)
        .select(
            "doc_id",
            "n_tokens",
            sha2("token_ids", 256).alias("ids_sha256"),
            sha2("decoded_bytes", 256).alias("decoded_sha256"),
        )
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding a 25% ``held_out`` split from training."""
    docs = CORPUS.read_in(spark, data_dir).withColumn("held_out", _in_fold(2, of=4))
    model = LanguageModel.fit(docs.filter(~col("held_out")))
    return model.predict(docs).select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% Jaccard similarity of their four-word shingles."""
    return JaccardJoin(CORPUS.read_in(spark, data_dir), words=4, percent=85).groups()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, excluding a 20% ``held_out`` split from training."""
    docs = CORPUS.read_in(spark, data_dir)
    held_out = _in_fold(0, of=5)
    model = ToxicityModel.fit(docs, LABELS.read_in(spark, data_dir).filter(~held_out))
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def token_record_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write new binary token shards and read back each document's offset, length and checksum."""
    encoder = BroadcastTokenizer(
        spark, Tokenizer.from_file(resolve_vocabulary_path(WORD_VOCABULARY))
    )
    output_dir = new_scratch_path(spark, "token_records")
    records = TokenRecordDataset.write(
        CORPUS.read_in(spark, data_dir), output_dir, encoder, EOS_TOKEN_ID
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return records.read(spark).select("doc_id", "start", "n_tokens", checksum)


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text pseudonymized with the session's key, and the replaced spans."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if key is None:
        log.warning(
            "%s is not set, so anyone can reverse these pseudonyms",
            PSEUDONYM_KEY_SETTING,
        )
    docs = pseudonyms.pseudonymize(
        CORPUS.read_in(spark, data_dir), (key or DEMO_KEY).encode()
    )
    n_replaced = size("pii_spans").cast("long").alias("n_replaced")
    return docs.select("doc_id", "text", n_replaced, "pii_spans")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove three-line spans that occurred earlier in the corpus from each document's text."""
    docs = line_dedup.remove_duplicate_lines(CORPUS.read_in(spark, data_dir))
    return docs.select("doc_id", "text", "n_lines", "n_removed")


def spot_signature_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 80% similarity of their spot signatures."""
    return SpotSignatures().groups(CORPUS.read_in(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain much of a benchmark item, and return the matching tiles."""
    docs = Decontaminator(BENCHMARK.read_in(spark, data_dir)).flag(
        CORPUS.read_in(spark, data_dir)
    )
    return docs.select(
        "doc_id", "contaminated", "n_items", "item_id", "coverage", "tiles"
    )


QUERIES = (
    byte_bpe_round_trip,
    language_predictions,
    near_duplicate_groups,
    toxicity_scores,
    token_record_listing,
    pseudonymized_texts,
    deduplicated_lines,
    spot_signature_groups,
    benchmark_contamination,
)


def byte_bpe(spark: SparkSession, vocabulary_dir: str | None = None) -> ByteBpe:
    """Load the BPE codec for the default byte-level vocabulary."""
    return ByteBpe(
        spark, read_ranks(resolve_vocabulary_path(BYTE_VOCABULARY, vocabulary_dir))
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` among ``of`` folds. A null ID is in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
