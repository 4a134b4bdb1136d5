"""Test that saved models can be reloaded and reused in batch and streaming jobs."""

import numpy as np
import pyarrow as pa
import pytest

from millrace.llm.language import LanguageModel
from millrace.llm.pseudonyms import pseudonymize
from millrace.llm.suffix_automaton import build_packed_automaton
from millrace.llm.toxicity import ToxicityModel, feature_hashes
from tests.compare import assert_same_rows, collect_rows
from tests.llm.documents import numbered

LANGUAGE_SAMPLES = {"de": b"der hund und die katze ", "en": b"the dog and the cat "}
LANGUAGE_MODEL = LanguageModel(
    {
        lang: (len(text), build_packed_automaton(text))
        for lang, text in LANGUAGE_SAMPLES.items()
    }
)


def make_toxicity_model(text):
    hashes = np.concatenate(
        [hash_array.values for hash_array in feature_hashes(pa.array([text]))]
    )
    features = np.unique(hashes.view(np.int64))
    return ToxicityModel(features, np.linspace(2, 3, len(features)), -1.5)


@pytest.mark.parametrize("text", ["", "wretched dog"])
def test_toxicity_model_save_load_round_trip(spark, tmp_path, text):
    model = make_toxicity_model(text)
    model.save(spark, f"{tmp_path}/model")
    loaded = ToxicityModel.load(spark, f"{tmp_path}/model")
    assert loaded.features.tolist() == model.features.tolist()
    assert (loaded.weights.tolist(), loaded.bias) == (
        model.weights.tolist(),
        model.bias,
    )


def test_streaming_with_saved_models_matches_batch(spark, tmp_path):
    def score_documents(docs, language_model, toxicity_model):
        identified = pseudonymize(
            language_model.keep_identified(docs), b"a key made up for this test"
        )
        return toxicity_model.score(identified).select("doc_id", "text", "score")

    # The email address is fake.
    docs = numbered(
        spark, ["the wretched dog", "die katze und der hund a@b.example", "12", None]
    )
    docs.coalesce(1).write.parquet(f"{tmp_path}/docs")
    toxicity_model = make_toxicity_model("wretched")
    expected = collect_rows(
        score_documents(
            spark.read.parquet(f"{tmp_path}/docs"), LANGUAGE_MODEL, toxicity_model
        )
    )
    assert sorted((doc_id, score > 0.5) for doc_id, _, score in expected) == [
        (0, True),
        (1, False),
    ]

    LANGUAGE_MODEL.save(spark, f"{tmp_path}/languages")
    toxicity_model.save(spark, f"{tmp_path}/toxicity")
    stream = score_documents(
        spark.readStream.schema(docs.schema).parquet(f"{tmp_path}/docs"),
        LanguageModel.load(spark, f"{tmp_path}/languages"),
        ToxicityModel.load(spark, f"{tmp_path}/toxicity"),
    )
    writer = stream.writeStream.trigger(availableNow=True)
    writer.start(
        f"{tmp_path}/out", checkpointLocation=f"{tmp_path}/state"
    ).awaitTermination()
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out"), expected)
