"""Byte-level BPE tokenization with lossless round trips between text and token ids."""

from __future__ import annotations

import base64
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from millrace.llm import batches
from millrace.llm.columns import with_struct_fields
from millrace.llm.subwords import BroadcastTokenizer, pack_token_ids

# Matches contractions; letters, digits or symbols with an optional leading space; then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

DECODED_SCHEMA = "decoded_bytes binary"


def bytes_to_unicode() -> list[str]:
    """Map each byte to its Latin-1 character if visible, else the next code point from U+0100."""
    fallbacks = iter(range(0x100, 0x200))
    is_visible = [chr(byte).isprintable() and byte != ord(" ") for byte in range(256)]
    return [chr(byte if is_visible[byte] else next(fallbacks)) for byte in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a vocabulary file with one Base64-encoded token and its rank per line."""
    with open(path, "rb") as file:
        entries = [line.split() for line in file if line.strip()]
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def build_tokenizer(
    ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> Tokenizer:
    """Build a BPE tokenizer that always merges the adjacent pair forming the lowest-rank token."""
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary needs a token for every single byte")
    byte_to_char = bytes_to_unicode()
    vocabulary = {
        token.decode("latin-1").translate(byte_to_char): ranks[token]
        for token in sorted(ranks, key=ranks.get)
    }
    merges = [
        (token[:i], token[i:])
        for token in vocabulary
        for i in range(1, len(token))
        if token[:i] in vocabulary and token[i:] in vocabulary
    ]
    tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(pattern), "isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    return tokenizer


class ByteBpe:
    """BPE encoder and decoder for a ranked vocabulary. Special tokens are treated as plain text."""

    def __init__(
        self,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
    ) -> None:
        tokenizer = build_tokenizer(ranks, pattern)
        char_to_byte = {ord(char): byte for byte, char in enumerate(bytes_to_unicode())}
        id_to_token = {
            token_id: token for token, token_id in tokenizer.get_vocab().items()
        }
        token_bytes = [
            (
                id_to_token[i].translate(char_to_byte).encode("latin-1")
                if i in id_to_token
                else None
            )
            for i in range(max(id_to_token) + 1)
        ]
        self._encoder = BroadcastTokenizer(
            spark, tokenizer, by_word=pattern == SPLIT_PATTERN
        )
        self._token_bytes = spark.sparkContext.broadcast(
            pa.array(token_bytes, pa.large_binary())
        )

    def encode(
        self,
        docs: DataFrame,
        *,
        offsets: bool = False,
        packed: bool = False,
        decoded: bool = False,
    ) -> DataFrame:
        """Tokenize each full text and add ``n_tokens`` and ``token_ids``.

        Null and empty texts produce no tokens. With ``packed``, the ids are a single binary value
        of little-endian 32-bit integers instead of an array. With ``offsets``, ``token_starts``
        and ``token_ends`` give each token's span in code points, end exclusive; if a character is
        split across tokens, each of their spans includes it. With ``decoded``, the ids are decoded
        to ``decoded_bytes`` in the same UDF, which avoids a second Python worker.
        """

        def encode_chunk(texts: pa.Array) -> list[pa.Array]:
            ids, row_offsets = self._encoder.encode(texts)
            spans = self._spans(ids, row_offsets) if offsets else ()
            sequences = (
                pack_token_ids(ids, row_offsets)
                if packed
                else batches.to_list_array(ids, row_offsets)
            )
            return [
                pa.array(np.diff(row_offsets)),
                sequences,
                *(batches.to_list_array(positions, row_offsets) for positions in spans),
                *(self._decode_part(sequences) if decoded else ()),
            ]

        schema = f"n_tokens bigint, token_ids {'binary' if packed else 'array<int>'}"
        if offsets:
            schema += ", token_starts array<int>, token_ends array<int>"
        if decoded:
            schema += f", {DECODED_SCHEMA}"
        return with_struct_fields(docs, batches.apply_to_text(encode_chunk, schema))

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode packed or unpacked ``token_ids`` into ``decoded_bytes`` and ``decoded_text``.

        Bytes are concatenated before UTF-8 decoding, so a character may span several tokens. If a
        sequence was truncated mid-character, the text contains U+FFFD and the bytes stay exact.
        A null sequence decodes as empty. An out-of-vocabulary id fails the job.
        """
        decoded = batches.apply_to_column(
            col("token_ids"), self._decode_part, DECODED_SCHEMA
        )
        text = make_valid_utf8(col("decoded_bytes").cast("string"))
        return with_struct_fields(df, decoded).withColumn("decoded_text", text)

    def _decode_part(self, sequences: pa.Array) -> list[pa.Array]:
        if pa.types.is_list(sequences.type):
            ids, row_offsets = batches.flatten_lists(sequences)
        else:
            data, byte_offsets = batches.flatten_bytes(sequences)
            ids = data.view("<u4")
            row_offsets = byte_offsets // 4
        data, token_offsets = self._bytes_of(ids)
        return [batches.to_binary_array(data, token_offsets[row_offsets])]

    def _bytes_of(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        tokens = self._token_bytes.value.take(ids)
        if tokens.null_count:
            raise ValueError("a token id is not in the vocabulary")
        return batches.flatten_bytes(tokens)

    def _spans(
        self, ids: np.ndarray, row_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's start and exclusive end character offsets within its text."""
        data, token_offsets = self._bytes_of(ids)
        char_counts = batches.lengths_to_offsets((data & 0xC0) != 0x80)
        text_starts = char_counts[token_offsets[row_offsets[:-1]]][
            batches.offsets_to_row_indices(row_offsets)
        ]
        return (
            char_counts[token_offsets[:-1] + 1] - 1 - text_starts,
            char_counts[token_offsets[1:]] - text_starts,
        )
