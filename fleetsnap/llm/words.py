"""Vectorized whitespace tokenization of a batch of texts."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from fleetsnap.llm.documents import get_lengths, offsets, concat_ranges
from fleetsnap.llm.hashing import GOLDEN_RATIO_64

_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\x0b\x0c\r", b"     ")


class WordIndex:
    """Words split on ASCII whitespace and numbered across all texts. Text ``n`` starts at word ``bounds[n]``."""

    def __init__(self, texts: Sequence[bytes]):
        data = np.frombuffer(
            (b" ".join(texts) + b" ").translate(_WHITESPACE_TO_SPACE), np.uint8
        )
        in_word = data != ord(" ")
        is_word_end = np.append(False, in_word[:-1]) & ~in_word
        self.bounds = np.searchsorted(
            np.flatnonzero(is_word_end), offsets(get_lengths(texts) + 1)
        )
        normalized = data[in_word | is_word_end]
        self.spaced = normalized.tobytes()
        self.starts = np.append(0, np.flatnonzero(normalized == ord(" ")) + 1)

    def joined(self, start: int, stop: int) -> bytes:
        """Return the words in ``[start, stop)`` joined by single spaces."""
        return self.spaced[self.starts[start] : self.starts[stop]][:-1]

    def sketches(self) -> np.ndarray:
        """Return a hash of each word's first and last eight bytes. Different words may collide."""
        uint64_view = np.ndarray(
            len(self.spaced), "<u8", self.spaced + bytes(8), strides=1
        )
        sizes = np.diff(self.starts)
        prefix = uint64_view[self.starts[:-1]] << (8 * np.maximum(8 - sizes, 0)).astype(
            np.uint64
        )
        suffix = uint64_view[np.maximum(self.starts[1:] - 8, 0)] * (sizes > 8)
        return (prefix.byteswap() ^ prefix ^ suffix * GOLDEN_RATIO_64) * GOLDEN_RATIO_64

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each ``width``-word window that lies within one text."""
        counts = np.maximum(np.diff(self.bounds) - width + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), concat_ranges(
            self.bounds[:-1], counts
        )
