"""Suffix sorting by prefix-free parsing (Boucher, Gagie, Kuhnle, Langmead, Manzini and Mun, 2019).

Texts are split at trigger strings into phrases that overlap by one trigger. No phrase suffix longer than a trigger is a
proper prefix of another, so two text suffixes can be compared by their phrase suffixes, with ties broken by the phrases
that follow. It is therefore enough to sort the suffixes of the dictionary (the distinct phrases) and of the parse, both
of which are small for repetitive texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from fleetsnap.llm.documents import get_lengths, offsets
from fleetsnap.llm.hashing import GOLDEN_RATIO_64, differs_from_previous


@dataclass(frozen=True)
class TriggerConfig:
    """Settings for selecting trigger strings with a rolling hash.

    About one in ``modulus`` n-grams of ``gram`` bytes is a hash hit. A trigger is a hit preceded by ``quiet`` misses.
    Requiring the misses prevents tiny phrases, even in a text like ``aaaa...``, and makes very long phrases rare.
    """

    gram: int
    modulus: int
    quiet: int

    @classmethod
    def for_matches_of(cls, n_bytes: int) -> TriggerConfig:
        """Return a config that produces about six phrases per match of ``n_bytes`` bytes."""
        return cls(
            gram=min(8, max(1, n_bytes // 8)),
            modulus=max(2, n_bytes * 2 // 25),
            quiet=n_bytes * 3 // 50,
        )

    @property
    def width(self) -> int:
        return self.quiet + self.gram

    def starts(self, text: bytes) -> np.ndarray:
        """Return the start offset of each trigger. Whether a substring is a trigger depends only on its own bytes."""
        # Reading eight bytes at every offset is equivalent to a base-256 polynomial rolling hash.
        hashes = np.ndarray(
            max(0, len(text) - self.gram + 1), "<u8", text + bytes(8), strides=1
        )
        multiplier = GOLDEN_RATIO_64 << np.uint64(64 - 8 * self.gram)
        hits = np.flatnonzero(hashes * multiplier < np.uint64(2**64 // self.modulus))
        return hits[hits - np.concatenate([[-1], hits[:-1]]) > self.quiet] - self.quiet


class SuffixRanks:
    """Inverse suffix array (``rank``) of multiple strings, built by prefix doubling. Equal suffixes share a rank."""

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray):
        self._ends = np.repeat(np.cumsum(lengths), lengths)
        # Level k holds a key for the first 2**k symbols of each suffix. Short prefixes fit in an integer, so they
        # need no sorting.
        self._levels = [symbols.astype(np.uint64)]
        base = int(symbols.max(initial=0)) + 2
        unresolved = np.arange(len(symbols))
        while base**2 < 2**64:
            self._levels.append(self._doubled(unresolved, base))
            base **= 2
        keys = self._levels.pop()
        self.rank = np.zeros(len(symbols), np.uint32)
        while len(unresolved):
            order = np.argsort(keys)
            unresolved = unresolved[order]
            is_group_start = differs_from_previous(keys[order])
            prev_ranks = self.rank[unresolved]
            indices = np.arange(len(unresolved))
            was_group_start = differs_from_previous(prev_ranks)
            rank_deltas = np.maximum.accumulate(
                indices * is_group_start
            ) - np.maximum.accumulate(indices * was_group_start)
            self.rank = self.rank.copy()
            self.rank[unresolved] = prev_ranks + rank_deltas
            self._levels.append(self.rank)
            is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
            unresolved = unresolved[
                is_tied & (unresolved + self._span <= self._ends[unresolved])
            ]
            keys = self._doubled(unresolved, len(symbols) + 1)

    @property
    def _span(self) -> int:
        return 1 << (len(self._levels) - 1)

    def _doubled(self, suffixes: np.ndarray, base: int) -> np.ndarray:
        keys = self._levels[-1]
        next_positions = suffixes + self._span
        next_keys = (keys.take(next_positions, mode="clip") + np.uint64(1)) * (
            next_positions < self._ends[suffixes]
        )
        return keys[suffixes].astype(np.uint64) * np.uint64(base) + next_keys

    def common_prefix(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) length, in symbols, for each pair of suffixes."""
        lengths = np.minimum(self._ends[left] - left, self._ends[right] - right)
        unequal_pairs = np.flatnonzero(self.rank[left] != self.rank[right])
        left = left[unequal_pairs]
        right = right[unequal_pairs]
        max_lcp = lengths[unequal_pairs]
        lcp = np.zeros(len(unequal_pairs), np.int64)
        for level, keys in reversed(list(enumerate(self._levels))):
            is_equal = keys.take(left + lcp, mode="clip") == keys.take(
                right + lcp, mode="clip"
            )
            lcp += (is_equal & (lcp < max_lcp)) * (1 << level)
        lengths[unequal_pairs] = lcp
        return lengths


class PrefixFreeParse:
    """The dictionary and parse of non-empty texts. Positions are byte offsets into the concatenated texts."""

    def __init__(self, texts: Sequence[bytes], triggers: TriggerConfig):
        phrases, starts, n_phrases = [], [], []
        for text, offset in zip(texts, offsets(get_lengths(texts)).tolist()):
            split_points = [point for point in triggers.starts(text).tolist() if point]
            phrases += [
                text[start : stop + triggers.width]
                for start, stop in zip([0, *split_points], [*split_points, len(text)])
            ]
            starts += [offset + point for point in (0, *split_points)]
            n_phrases.append(len(split_points) + 1)
        dictionary = sorted(set(phrases))
        phrase_ids = {phrase: phrase_id for phrase_id, phrase in enumerate(dictionary)}
        parse = np.array([phrase_ids[phrase] for phrase in phrases])

        self._starts = np.array(starts)
        self._phrase_at = np.repeat(
            np.arange(len(starts)), np.diff([*starts, sum(map(len, texts))])
        )
        self._last_of_text = np.repeat(np.cumsum(n_phrases) - 1, n_phrases)
        self._in_dictionary = offsets(get_lengths(dictionary))[parse]
        self._dictionary = SuffixRanks(
            np.frombuffer(b"".join(dictionary), np.uint8), get_lengths(dictionary)
        )
        self._parse = SuffixRanks(parse, np.array(n_phrases))

    def _locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each position to the index of its phrase in the parse and the offset of its suffix in the dictionary."""
        phrase_index = self._phrase_at[positions]
        return (
            phrase_index,
            self._in_dictionary[phrase_index] + positions - self._starts[phrase_index],
        )

    def suffix_order(self, positions: np.ndarray) -> np.ndarray:
        """Sort ``positions`` in text suffix order: by dictionary suffix, then by the next parse suffix."""
        phrase_index, dict_offset = self._locate(positions)
        next_rank = self._parse.rank.take(phrase_index + 1, mode="clip")
        return positions[
            np.argsort(
                self._dictionary.rank[dict_offset].astype(np.int64) << 32 | next_rank
            )
        ]

    def common_prefix(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) length, in bytes, for each pair of text suffixes."""
        (left_phrase, left_offset), (right_phrase, right_offset) = self._locate(
            left
        ), self._locate(right)
        lcp = self._dictionary.common_prefix(left_offset, right_offset)
        can_extend = (
            self._dictionary.rank[left_offset] == self._dictionary.rank[right_offset]
        ) & (left_phrase < self._last_of_text[left_phrase])
        left_phrase = left_phrase[can_extend] + 1
        right_phrase = right_phrase[can_extend] + 1
        n_equal = np.minimum(
            self._parse.common_prefix(left_phrase, right_phrase),
            self._last_of_text[left_phrase] - left_phrase,
        )
        left_phrase = left_phrase + n_equal
        right_phrase = right_phrase + n_equal
        tail_lcp = self._dictionary.common_prefix(
            self._in_dictionary[left_phrase], self._in_dictionary[right_phrase]
        )
        lcp[can_extend] = self._starts[left_phrase] - left[can_extend] + tail_lcp
        return lcp
