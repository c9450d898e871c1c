"""Batch tokenization of text inside Spark tasks."""

import os
from collections.abc import Callable
from itertools import chain
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillhouse.llm.batches import list_offsets

# Bytes of text to encode at once. Larger slices benefit more from word deduplication.
SLICE_BYTES = 8 << 20

_MAX_REMEMBERED_BYTES = 64 << 20
_WORDS_PER_CALL = 256
_WORDS_PER_CHUNK = 1 << 16
# A tokenizer ignores whitespace if encoding this text whole and word by word gives the same ids.
_WHITESPACE_PROBE_TEXT = " It's  a\tb,\n\nc. 12 3\r\n-\x0b-\x0cNew York "


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


class TextEncoder:
    """Encodes texts as token ids using a ``tokenizers`` definition, without adding special tokens.

    If the tokenizer ignores whitespace, a text's ids are the concatenated ids of its words. Each
    distinct word is then encoded once and stored in a size-limited cache.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_words = self._ids(_WHITESPACE_PROBE_TEXT) == list(
            chain(*map(self._ids, _WHITESPACE_PROBE_TEXT.split()))
        )
        self._words = pa.chunked_array([[]], pa.string())
        self._word_ids = pa.chunked_array([[]], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, or an empty list for null."""
        texts = texts.fill_null("").cast(pa.string())
        if not self._by_words:
            return pa.array(
                [self._ids(text) for text in texts.to_pylist()], self._word_ids.type
            )
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        ids = self._recall(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(word_lists.offsets), ids.values
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _recall(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._word_ids.nbytes > _MAX_REMEMBERED_BYTES:
            # Frequent words tend to be cached first, so evict the newer half.
            half = len(self._words) // 2
            self._words, self._word_ids = self._words[:half], self._word_ids[:half]
        matches = pc.index_in(self._words, words)
        hit_indices = matches.drop_null().to_numpy()
        positions = np.full(len(words), -1)
        positions[hit_indices] = np.arange(len(hit_indices))
        uncached_words = words.filter(positions < 0)
        positions[positions < 0] = len(hit_indices) + np.arange(len(uncached_words))
        new_chunks = [
            self._encode_words(uncached_words[start : start + _WORDS_PER_CALL])
            for start in range(0, len(uncached_words), _WORDS_PER_CALL)
        ]
        cached_chunks = self._word_ids.filter(matches.is_valid()).chunks
        ids = pa.chunked_array(
            [*cached_chunks, *new_chunks], self._word_ids.type
        ).combine_chunks()
        self._words = _append_chunked(self._words, [uncached_words])
        self._word_ids = _append_chunked(self._word_ids, new_chunks)
        return ids.take(positions)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words as one string, which is twice as fast, then split the ids by word offset."""
        joined = " ".join(words.to_numpy(zero_copy_only=False))
        encoding = self._tokenizer.encode(joined, add_special_tokens=False)
        token_starts = np.fromiter(
            map(itemgetter(0), encoding.offsets), np.int32, len(encoding)
        )
        word_starts = list_offsets(pc.utf8_length(words).to_numpy() + 1)
        offsets = np.searchsorted(token_starts, word_starts).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.array(encoding.ids, np.uint32))


def _append_chunked(
    existing: pa.ChunkedArray, new_chunks: list[pa.Array]
) -> pa.ChunkedArray:
    """Append values without copying existing chunks, except for a partially filled last chunk."""
    *full_chunks, last_chunk = existing.chunks
    if len(last_chunk) >= _WORDS_PER_CHUNK:
        full_chunks = [*full_chunks, last_chunk]
        last_chunk = last_chunk[:0]
    return pa.chunked_array([*full_chunks, pa.concat_arrays([last_chunk, *new_chunks])])


def distribute_encoder(spark: SparkSession, path: str) -> Callable[[], TextEncoder]:
    """Broadcast a tokenizer file and return a function that tasks call to get an encoder."""
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )

    def get_encoder() -> TextEncoder:
        # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
        cache = broadcast.value
        if "encoder" not in cache:
            cache["encoder"] = TextEncoder(cache["definition"])
        return cache["encoder"]

    return get_encoder
