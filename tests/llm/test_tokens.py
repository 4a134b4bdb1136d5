"""Test byte-level BPE and token records against the tiktoken and tokenizers libraries."""

import hashlib
import io
import random
import struct
import zlib
from itertools import accumulate
from pathlib import Path

import pytest
import tiktoken
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from millrace.llm import framing, queries, subwords
from millrace.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, read_ranks
from millrace.llm.subwords import BroadcastTokenizer, resolve_vocabulary_path
from millrace.llm.token_records import TokenRecordDataset
from tests.compare import assert_same_rows, collect_rows
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    numbered,
    table,
    with_conflicting_columns,
)

# Synthetic fragments that cover both sides of every pre-tokenization boundary.
FRAGMENTS = [
    *(" ", " ", "  ", "\n", "\t", "\r\n", "\x0b", "\x1c", "\x85", "\xa0", " ", "　"),
    *("a", "word", "It", "'s", "'ll", "'", ".", ",", "...", "12", "é", "é", "́", "Σ"),
    *("漢字", "😀", "​", "\x00", "<|endoftext|>", "aaaaaaa", "٣"),
]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(40))) for _ in range(1_500)
    ]
    return [*random_texts, *(text for _, text in EDGE_CASE_ROWS), "!" * 20_000]


@pytest.fixture(scope="module")
def codec(spark):
    return queries.byte_bpe(spark)


@pytest.fixture(scope="module")
def word_tokenizer():
    return Tokenizer.from_file(resolve_vocabulary_path(queries.WORD_VOCABULARY))


def build_tiktoken_encoding(name=queries.BYTE_VOCABULARY, pattern=SPLIT_PATTERN):
    ranks = read_ranks(resolve_vocabulary_path(name))
    return tiktoken.Encoding(
        name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def test_ids_and_offsets_match_reference_and_text_round_trips(spark, codec, texts):
    hf_tokenizer = Tokenizer.from_file(resolve_vocabulary_path("byte_bpe_50k.json"))
    encoding = build_tiktoken_encoding()
    hf_tokenizer.encode_special_tokens, hf_tokenizer.post_processor = True, None
    encoded = codec.encode(
        with_conflicting_columns(numbered(spark, texts)), offsets=True
    )
    rows = codec.decode(encoded).orderBy("doc_id").toArrow().to_pylist()
    assert len(rows) == len(texts)
    for row, text in zip(rows, (text or "" for text in texts)):
        assert row["token_ids"] == encoding.encode_ordinary(text)
        assert (
            list(zip(row["token_starts"], row["token_ends"]))
            == hf_tokenizer.encode(text).offsets
        )
        assert (row["n_tokens"], row["decoded_text"]) == (len(row["token_ids"]), text)


@pytest.mark.parametrize("pattern", [SPLIT_PATTERN, r"\S+\s*|\s+"])
def test_encodes_with_custom_vocabulary_and_pattern_when_cache_is_full(
    spark, monkeypatch, texts, pattern
):
    monkeypatch.setattr(subwords, "MEMO_BYTES", 60_000)
    name = "byte_bpe_multi_50k.tiktoken"
    encoding = build_tiktoken_encoding(name, pattern)
    custom_codec = ByteBpe(spark, read_ranks(resolve_vocabulary_path(name)), pattern)
    result = custom_codec.encode(numbered(spark, texts).repartition(24), packed=True)
    expected = [
        (n, pack_token_ids(encoding.encode_ordinary(text or "")))
        for n, text in enumerate(texts)
    ]
    assert_same_rows(result.select("doc_id", "token_ids"), expected)


def test_decodes_sequence_split_inside_multibyte_character(spark, codec):
    ids = build_tiktoken_encoding().encode_ordinary("a😀")
    sequences = spark.createDataFrame(
        [(ids[:-1],), (ids[-1:],), (None,)], "token_ids array<int>"
    )
    head, tail, null_row = collect_rows(codec.decode(sequences).drop("token_ids"))
    assert head[0] + tail[0] == "a😀".encode()
    assert (head[1], tail[1], null_row) == ("a�", "�", (b"", ""))


def test_decode_raises_on_unknown_token_id(spark, codec):
    with pytest.raises(PySparkException):
        codec.decode(spark.sql("SELECT array(60000) AS token_ids")).collect()


def test_corpus_digests_match_reference(spark, data_dir, corpus_texts):
    encoding, expected = build_tiktoken_encoding(), []
    for doc_id, text in corpus_texts.items():
        ids = encoding.encode_ordinary(text)
        digests = [
            hashlib.sha256(data).hexdigest()
            for data in (pack_token_ids(ids), text.encode())
        ]
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(queries.byte_bpe_round_trip(spark, data_dir), expected)


def expected_records(tokenizer, rows, end_id):
    encoded = (
        tokenizer.encode(text or "", add_special_tokens=False) for _, text in rows
    )
    sequences = [[*encoding.ids, end_id] for encoding in encoded]
    starts = accumulate(map(len, sequences), initial=0)
    return [
        (row[0], start, len(ids), pack_token_ids(ids))
        for row, start, ids in zip(rows, starts, sequences)
    ]


def test_corpus_records_match_reference(spark, data_dir, corpus_texts, word_tokenizer):
    records = expected_records(word_tokenizer, sorted(corpus_texts.items()), end_id=1)
    expected = [(*metadata, zlib.crc32(ids)) for *metadata, ids in records]
    assert_same_rows(queries.token_record_listing(spark, data_dir), expected)


@pytest.mark.parametrize("end_id", [1, 2**16])
def test_records_round_trip_and_shuffle_deterministically(
    spark, folder, word_tokenizer, texts, end_id
):
    docs = with_conflicting_columns(numbered(spark, texts)).repartition(5)
    TokenRecordDataset.write(
        docs, folder.path, BroadcastTokenizer(spark, word_tokenizer), end_id, shards=4
    )
    dataset = TokenRecordDataset.at(spark, folder.path)
    expected = expected_records(word_tokenizer, list(enumerate(texts)), end_id)
    assert dataset.manifest(spark).count() == 4
    assert_same_rows(dataset.read(spark), expected)
    first, same_seed, other_seed = (
        collect_rows(dataset.shuffled(spark, seed)) for seed in (1, 1, 2)
    )
    assert (
        sorted(first) == sorted(other_seed) == expected
        and expected != first == same_seed != other_seed
    )


def test_writes_one_record_per_edge_case_row(spark, folder, word_tokenizer):
    encoder = BroadcastTokenizer(spark, word_tokenizer)
    path = f"{folder.path}/odd rows"
    records = TokenRecordDataset.write(
        table(spark, EDGE_CASE_ROWS), path, encoder, 1
    ).read(spark)
    ids, starts, lengths, sequences = zip(*collect_rows(records.orderBy("start")))
    expected = expected_records(word_tokenizer, EDGE_CASE_ROWS, 1)
    assert_same_rows(zip(ids, sequences), [(row[0], row[3]) for row in expected])
    assert ids == (None, None, *sorted(ids[2:])) and starts[1:] == tuple(
        accumulate(lengths[:-1])
    )
    with pytest.raises(FileExistsError):
        TokenRecordDataset.write(table(spark, EDGE_CASE_ROWS), path, encoder, 1)


@pytest.mark.parametrize("suffix", ["records", "index"])
def test_read_ignores_orphaned_files_and_detects_truncation(
    spark, folder, word_tokenizer, suffix
):
    docs = numbered(spark, ["one two", "three"])
    dataset = TokenRecordDataset.write(
        docs, folder.path, BroadcastTokenizer(spark, word_tokenizer), 1, shards=1
    )
    [file] = Path(folder.path).glob(f"*.{suffix}")
    file.with_stem("shard-000000-failed").write_bytes(b"what a lost executor left")
    assert dataset.read(spark).count() == 2
    file.write_bytes(file.read_bytes()[: -framing.INDEX_ENTRY_DTYPE.itemsize])
    with pytest.raises(PySparkException, match="damaged"):
        dataset.read(spark).collect()


def test_frame_matches_documented_layout_and_detects_bit_flips():
    def masked_crc(data):
        crc = zlib.crc32(data)
        return struct.pack("<I", ((crc >> 15 | crc << 17) + 0xA282EAD8) % 2**32)

    length = struct.pack("<Q", 3)
    record = framing.encode_record(b"abc")
    assert record == length + masked_crc(length) + b"abc" + masked_crc(b"abc")
    assert list(
        framing.read_payloads(io.BytesIO(record + framing.encode_record(b"")), 2)
    ) == [b"abc", b""]
    for bit in range(8 * len(record)):
        corrupted = (int.from_bytes(record) ^ 1 << bit).to_bytes(len(record))
        with pytest.raises(ValueError):
            list(framing.read_payloads(io.BytesIO(corrupted), 1))
