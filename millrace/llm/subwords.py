"""Tokenize Arrow batches with the ``tokenizers`` library, encoding each distinct word only once."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from millrace.llm.batches import (
    to_binary_array,
    to_list_array,
    flatten_bytes,
    flatten_lists,
    lengths_to_offsets,
)

MEMO_BYTES = 48 * 1024 * 1024
WORDS_PER_CALL = 2_000


def resolve_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class BroadcastTokenizer:
    """A tokenizer broadcast to executors, so only the driver needs the vocabulary file.

    With ``by_word``, texts are split at word boundaries and each worker caches up to ``MEMO_BYTES``
    of words and their token ids. The output matches the library's as long as no token spans a word
    and the whitespace, comma or period after it. Disable it for tokenizers that have such tokens.
    """

    def __init__(
        self, spark: SparkSession, tokenizer: Tokenizer, by_word: bool = True
    ) -> None:
        self.vocabulary_size = max(tokenizer.get_vocab().values()) + 1
        self.by_word = by_word
        # Workers reuse broadcast values across tasks, so the cache persists between tasks too.
        self._shared = spark.sparkContext.broadcast((tokenizer, {}))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. Null is treated as an empty string."""
        data, offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.by_word:
            is_boundary[2:-1] = _is_word_boundary(data[:-2], data[1:-1], data[2:])
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).cast(pa.binary()).dictionary_encode()
        ids, token_offsets = flatten_lists(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return ids, token_offsets[np.searchsorted(boundaries, offsets)]

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word, encoding only cache misses. Words must be distinct."""
        tokenizer, cache = self._shared.value
        cached = cache.get("words") or _encode_words(tokenizer, words[:0])
        positions = pc.index_in(cached["word"], value_set=words)
        hits = positions.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        encoded = _encode_words(tokenizer, words.take(misses))
        if cached.nbytes + encoded.nbytes <= MEMO_BYTES and len(encoded):
            merged = pa.concat_tables([cached, encoded])
            cache["words"] = (
                merged.combine_chunks() if merged["word"].num_chunks > 256 else merged
            )
        ids = pa.concat_arrays(
            [*cached["ids"].filter(positions.is_valid()).chunks, *encoded["ids"].chunks]
        )
        return ids.take(np.argsort(np.concatenate([hits, misses])))


def pack_token_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize each token sequence as little-endian unsigned 32-bit integers."""
    return to_binary_array(ids.astype("<u4"), offsets)


def _is_word_boundary(
    prev_byte: np.ndarray, current_byte: np.ndarray, next_byte: np.ndarray
) -> np.ndarray:
    """Check whether a word definitely ends at a UTF-8 byte. False negatives only affect performance."""
    # Whitespace is never a visible ASCII character or a two-byte sequence with a lead byte above 0xC2.
    is_non_space = ((current_byte > 0x20) & (current_byte < 0x7F)) | (
        (prev_byte > 0xC2) & (prev_byte < 0xE0)
    )
    is_lowercase = (current_byte >= ord("a")) & (current_byte <= ord("z"))
    next_is_space = (next_byte == ord(" ")) | (next_byte == ord("\n"))
    next_is_punctuation = (next_byte == ord(",")) | (next_byte == ord("."))
    return (is_non_space & next_is_space) | (is_lowercase & next_is_punctuation)


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.Table:
    ids = [np.zeros(0, np.int32)]
    counts = [np.zeros(0, np.int64)]
    for start in range(0, len(words), WORDS_PER_CALL):
        batch = words[start : start + WORDS_PER_CALL].cast(pa.string()).to_pylist()
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids.append(np.array(encoding.ids, np.int32))
        counts.append(
            np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
        )
    ids_per_word = to_list_array(
        np.concatenate(ids), lengths_to_offsets(np.concatenate(counts))
    )
    return pa.table({"word": words, "ids": ids_per_word})
