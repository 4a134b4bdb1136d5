"""Toxicity scoring with sparse logistic regression over hashed word n-grams and skip-grams.

A long text has thousands of features but only a few toxic terms, so an unconstrained model overfits.
Training therefore first selects the features whose counts differ between classes and scales each by
its log-count ratio (Wang and Manning, 2012), then fits the weights with FTRL-proximal.
Term frequencies are scaled sublinearly, so each repeat of a feature adds less than the last.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    lit,
    log,
    octet_length,
    pmod,
    zeroifnull,
)

from millrace.llm import batches
from millrace.llm.columns import with_struct_fields
from millrace.llm.ftrl import Ftrl, sigmoid
from millrace.llm.staging import sample_per_label, store
from millrace.llm.words import RaggedHashes, TokenizedTexts, distinct

# Word offsets for each feature type: unigrams, bigrams and 1-skip bigrams.
NGRAM_OFFSETS = ((0,), (0, 1), (0, 2))
# Word prefixes of these lengths act as stems, so that inflected forms share a feature.
STEM_LENGTHS = (4, 6)

TEXT_BYTES_PER_SHARD = 4 * 1024 * 1024
EXAMPLES_PER_SHARD = 5_000
LOOKUP_FILTER_SIZE = 2**22
EXAMPLES_SCHEMA = "at array<int>, strengths array<double>"
STATE_SCHEMA = "at bigint, z double, n double"


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    Training samples up to ``texts_per_label`` distinct full texts per label and selects up to
    ``max_features`` features with a G-statistic of at least ``min_evidence``. In each of ``mixes``
    rounds of parameter mixing, every shard trains for ``epochs`` epochs from the shared optimizer
    state, and the resulting states are averaged. Each epoch drops a ``dropout`` fraction of the
    features, so that a toxic term still gets a weight when it co-occurs with others.
    """

    texts_per_label: int = 20_000
    max_features: int = 100_000
    min_evidence: float = 10.0
    mixes: int = 3
    epochs: int = 2
    dropout: float = 0.3
    optimizer: Ftrl = Ftrl()


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse logistic regression model: sorted feature hashes, their nonzero weights and a bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        config: TrainingConfig = TrainingConfig(),
    ) -> ToxicityModel:
        """Train on the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

        Null texts and other label values are ignored. A document with multiple labels is toxic if
        any of them is 1. Neither partitioning nor duplicate texts affect the model.
        """
        valid_labels_df = labels.selectExpr("doc_id", "int(toxic) AS label").filter(
            "label IN (0, 1)"
        )
        valid_labels_df = valid_labels_df.groupBy("doc_id").agg(
            F.max("label").alias("label")
        )
        sample_df, metrics = store(
            sample_per_label(docs, config.texts_per_label, valid_labels_df),
            size=zeroifnull(F.sum(octet_length("text"))),
        )
        features, values = _select_features(
            sample_df, metrics["size"] // TEXT_BYTES_PER_SHARD + 1, config
        )
        vocabulary = _Vocabulary(docs.sparkSession, features)

        def vectorize(texts: pa.Array) -> list[pa.Array]:
            indices, term_freqs, offsets = vocabulary.find(texts)
            return [
                batches.to_list_array(indices, offsets),
                batches.to_list_array(term_freqs, offsets),
            ]

        examples_df, _ = store(
            with_struct_fields(
                sample_df, batches.apply_to_text(vectorize, EXAMPLES_SCHEMA)
            ).drop("text")
        )
        # Model the bias as an extra constant feature present in every example.
        values = np.append(values, 1.0)
        state = np.zeros((2, len(values)))
        shards = metrics["count"] // EXAMPLES_PER_SHARD + 1
        for _ in range(config.mixes):
            state = _average_shard_states(examples_df, shards, values, state, config)
        weights = config.optimizer.weights(*state) * values
        nonzero = np.flatnonzero(weights[:-1])
        return cls(features[nonzero], weights[nonzero], float(weights[-1]))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        """Load a saved model from ``path``."""
        table = (
            spark.read.parquet(path)
            .select("feature", "weight")
            .toArrow()
            .sort_by("feature")
        )
        weights = table["weight"].to_numpy()
        return cls(
            table["feature"].drop_null().to_numpy(), weights[:-1], float(weights[-1])
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write a new Parquet table of ``feature`` and ``weight``. The bias row has a null feature."""
        features = pa.array([*self.features.tolist(), None], pa.int64())
        table = pa.table(
            {"feature": features, "weight": np.append(self.weights, self.bias)}
        )
        spark.createDataFrame(table).write.parquet(path)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column with the probability that the full text is toxic.

        Null texts and texts with no words are scored on the bias alone. An untrained model
        returns 0.5.
        """
        vocabulary = _Vocabulary(docs.sparkSession, self.features)

        def score_batch(texts: pa.Array) -> list[pa.Array]:
            indices, term_freqs, offsets = vocabulary.find(texts)
            contributions = self.weights[indices] * term_freqs
            margins = np.bincount(
                batches.offsets_to_row_indices(offsets), contributions, len(texts)
            )
            return [pa.array(sigmoid(margins + self.bias))]

        return with_struct_fields(
            docs, batches.apply_to_text(score_batch, "score double")
        )


class _Vocabulary:
    """Broadcast lookup of sorted feature hashes. A Bloom-style filter avoids most binary searches."""

    def __init__(self, spark: SparkSession, features: np.ndarray) -> None:
        lookup_filter = np.zeros(LOOKUP_FILTER_SIZE, bool)
        lookup_filter[features & (LOOKUP_FILTER_SIZE - 1)] = True
        self._shared = spark.sparkContext.broadcast((features, lookup_filter))

    def find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's in-vocabulary features in CSR form: indices, sublinear TF and offsets."""
        features, lookup_filter = self._shared.value
        hits = []
        for feature_group in feature_hashes(texts):
            hashes = feature_group.values.view(np.int64)
            candidates = np.flatnonzero(
                lookup_filter[hashes & (LOOKUP_FILTER_SIZE - 1)]
            )
            indices = np.searchsorted(features, hashes[candidates], "right") - 1
            in_vocabulary = features[indices] == hashes[candidates]
            row_indices = (
                np.searchsorted(
                    feature_group.offsets, candidates[in_vocabulary], "right"
                )
                - 1
            )
            hits.append(row_indices << 32 | indices[in_vocabulary])
        hits, counts = np.unique(np.concatenate(hits), return_counts=True)
        offsets = batches.lengths_to_offsets(
            np.bincount(hits >> 32, minlength=len(texts))
        )
        return hits & 0xFFFFFFFF, _sublinear_tf(counts), offsets


def feature_hashes(texts: pa.Array) -> list[RaggedHashes]:
    """Return the per-text hashes for each feature type, including duplicates."""
    words = TokenizedTexts.alphanumeric(texts)
    stems = [words.stems(length).hashes() for length in STEM_LENGTHS]
    return [*stems, *map(words.hashes().grams, NGRAM_OFFSETS)]


def _sublinear_tf(counts: np.ndarray) -> np.ndarray:
    return 1 + np.log(counts)


def _repartition_by_shard(df: DataFrame, shards: int) -> DataFrame:
    return df.withColumn("shard", pmod("draw", lit(shards))).repartition(
        shards, "shard"
    )


def _select_features(
    sample_df: DataFrame, shards: int, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Select features by G-test and return their hashes and absolute log-count ratios."""
    counts_df, totals = store(
        _repartition_by_shard(sample_df, shards)
        .groupBy("shard")
        .applyInArrow(_count_features, "feature bigint, toxic bigint, clean bigint")
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")),
        toxic=zeroifnull(F.sum("toxic")) + 1,
        clean=zeroifnull(F.sum("clean")) + 1,
    )
    proportions = {
        label: totals[label] / (totals["toxic"] + totals["clean"]) for label in totals
    }

    def g_test_term(label: str) -> Column:
        expected = proportions[label] * (col("toxic") + col("clean"))
        return zeroifnull(col(label) * log(col(label) / expected))

    ratio = (col("toxic") / proportions["toxic"] + 2) / (
        col("clean") / proportions["clean"] + 2
    )
    selected = (
        counts_df.withColumn(
            "evidence", 2 * (g_test_term("toxic") + g_test_term("clean"))
        )
        .filter(col("evidence") >= config.min_evidence)
        .orderBy(desc("evidence"), "feature")
        .limit(config.max_features)
        .select("feature", F.abs(log(ratio)).alias("value"))
        .toArrow()
        .sort_by("feature")
    )
    return selected["feature"].to_numpy(), selected["value"].to_numpy()


def _count_features(shard: pa.Table) -> pa.Table:
    """Compute per-class document frequencies for features in at least two of the shard's texts."""
    texts = shard["text"].combine_chunks()
    by_label = ([], [])
    for chunk in batches.parts(texts):
        for label, *feature_groups in zip(
            shard["label"][chunk].to_pylist(), *feature_hashes(texts[chunk])
        ):
            by_label[label].append(distinct(np.concatenate(feature_groups)))
    clean, toxic = (
        np.sort(np.concatenate([np.zeros(0, np.uint64), *arrays]))
        for arrays in by_label
    )
    all_hashes = np.sort(np.concatenate([clean, toxic]))
    features = distinct(all_hashes[1:][all_hashes[1:] == all_hashes[:-1]])
    counts = {
        name: np.searchsorted(hashes, features, "right")
        - np.searchsorted(hashes, features)
        for name, hashes in (("toxic", toxic), ("clean", clean))
    }
    return pa.table({"feature": features.view(np.int64), **counts})


def _average_shard_states(
    examples_df: DataFrame,
    shards: int,
    values: np.ndarray,
    state: np.ndarray,
    config: TrainingConfig,
) -> np.ndarray:
    """Train each shard from the same optimizer state and return the average of the resulting states."""
    broadcast_params = examples_df.sparkSession.sparkContext.broadcast((values, state))

    def deterministic_mean(name: str) -> Column:
        # Average as decimals because floating-point sums depend on row order.
        return avg(col(name).cast("decimal(28,12)")).cast("double").alias(name)

    averaged = (
        _repartition_by_shard(examples_df, shards)
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _train_shard(shard, *broadcast_params.value, config),
            STATE_SCHEMA,
        )
        .groupBy("at")
        .agg(deterministic_mean("z"), deterministic_mean("n"))
        .toArrow()
    )
    state = state.copy()
    state[:, averaged["at"].to_numpy()] = (
        averaged["z"].to_numpy(),
        averaged["n"].to_numpy(),
    )
    return state


def _train_shard(
    shard: pa.Table, values: np.ndarray, state: np.ndarray, config: TrainingConfig
) -> pa.Table:
    shard = shard.sort_by([("draw", "ascending"), ("label", "ascending")])
    examples = shard["at"].to_numpy()
    term_freqs = shard["strengths"].to_numpy()
    labels, (z, n) = shard["label"].to_pylist(), state.copy()
    rng = np.random.default_rng(np.count_nonzero(z))
    for _ in range(config.epochs):
        for i in rng.permutation(len(examples)):
            keep_mask = rng.random(len(examples[i])) >= config.dropout
            indices = np.append(examples[i][keep_mask], len(values) - 1)
            inputs = values[indices] * np.append(term_freqs[i][keep_mask], 1.0)
            config.optimizer.learn(z, n, indices, inputs, labels[i])
    return pa.table({"at": np.arange(len(z)), "z": z, "n": n})
