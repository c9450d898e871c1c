"""Hashed character n-gram features for language identification."""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import regex

_MAX_NGRAM_LENGTH = 4
_WINDOW = 1 << 16
_MULTIPLIER = np.uint32(0x9E3779B1)
_MARK, _LETTER = 1, 2


class SubwordHasher:
    """Hashes each word's character 1- to 4-grams, including word boundaries, into buckets.

    A word is a lowercased sequence of letters and combining marks. Bucket ids range from 1 to
    ``2 ** bits``; 0 marks a position where no n-gram starts.
    """

    def __init__(self, bits: int) -> None:
        self._shift = np.uint32(32 - bits)
        self._kinds = np.zeros(sys.maxunicode + 1, np.uint8)
        code_point_bytes = np.arange(len(self._kinds), dtype="<u4").tobytes()
        all_chars = code_point_bytes.decode("utf-32-le", "surrogatepass")
        for category, pattern in ((_MARK, r"\p{M}+"), (_LETTER, r"\p{L}+")):
            for match in regex.finditer(pattern, all_chars):
                self._kinds[match.start() : match.end()] = category

    def buckets(self, text: str) -> np.ndarray:
        """Return the bucket ids of all n-grams in a text."""
        code_points, _ = self._spell([text])
        return np.concatenate(
            [bucket_ids[bucket_ids > 0] for _, bucket_ids in self._windows(code_points)]
        )

    def sums(self, texts: Sequence[str | None], weights: np.ndarray) -> np.ndarray:
        """Sum the ``weights`` rows for each text's n-grams. Texts with no letters get zeros."""
        code_points, text_starts = self._spell(texts)
        totals = np.zeros((len(texts), weights.shape[1]))
        for offset, bucket_ids in self._windows(code_points):
            values = weights.take(bucket_ids[0], axis=0)
            for ids in bucket_ids[1:]:
                values += weights.take(ids, axis=0)
            first = np.searchsorted(text_starts, offset, side="right") - 1
            last = np.searchsorted(text_starts, offset + len(values))
            totals[first:last] += np.add.reduceat(
                values, np.maximum(text_starts[first:last] - offset, 0)
            )
        has_letter = (
            np.maximum.reduceat(self._kinds.take(code_points), text_starts) == _LETTER
        )
        return totals * has_letter[:, None]

    def _spell(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated code points (0 outside words) and each text's start offset."""
        padded = [f" {(text or '').lower()} " for text in texts]
        text_starts = np.cumsum([0, *map(len, padded)])[:-1]
        joined = "".join(padded) + " " * (_MAX_NGRAM_LENGTH - 1)
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        return code_points * (self._kinds.take(code_points) > 0), text_starts

    def _windows(self, code_points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each window's offset and its bucket ids, indexed by n-gram length and position."""
        for offset in range(0, len(code_points) - _MAX_NGRAM_LENGTH + 1, _WINDOW):
            window = code_points[offset : offset + _WINDOW + _MAX_NGRAM_LENGTH - 1]
            size = len(window) - _MAX_NGRAM_LENGTH + 1
            shifted = [
                window[shift : shift + size] for shift in range(_MAX_NGRAM_LENGTH)
            ]
            first, second, third = (chars > 0 for chars in shifted[:3])
            in_word_masks = (first, first | second, second, second & third)
            bucket_ids = np.empty((_MAX_NGRAM_LENGTH, size), np.uint32)
            hashes = np.ones(size, np.uint32)
            for idx, (chars, mask) in enumerate(zip(shifted, in_word_masks)):
                hashes = (hashes ^ (hashes >> 15) ^ chars) * _MULTIPLIER
                bucket_ids[idx] = ((hashes >> self._shift) + 1) * mask
            yield offset, bucket_ids
