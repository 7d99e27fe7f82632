"""A double-array trie (Aoe, 1989) with vectorized prefix search from every position of a text."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby

import numpy as np

_ALPHABET_SIZE = 256


@dataclass(frozen=True)
class DoubleArrayTrie:
    """A byte trie in which node ``s`` transitions on byte ``c`` to ``t = base[s] + c`` if ``check[t] == s``.

    ``value`` is -1 for non-terminal nodes.
    """

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def build(cls, values: Mapping[bytes, int]) -> DoubleArrayTrie:
        """Build a trie from a mapping of non-empty keys to non-negative values."""
        occupied = bytearray(b"\x01" * _ALPHABET_SIZE + bytes(_ALPHABET_SIZE))
        base, check, value = {}, {}, {}
        # Single-child nodes fit any free slot. Others resume the search at the last slot used for the same fanout.
        last_slot_by_fanout = {}
        stack = [(0, 0, sorted(values))]
        while stack:
            node, depth, keys = stack.pop()
            if keys and len(keys[0]) == depth:
                value[node] = values[keys.pop(0)]
            children = {
                byte: list(group)
                for byte, group in groupby(keys, lambda key: key[depth])
            }
            if not children:
                continue
            min_byte = min(children)
            slot = occupied.index(0, last_slot_by_fanout.get(len(children), 0))
            while any(occupied[slot - min_byte + byte] for byte in children):
                slot = occupied.index(0, slot + 1)
            last_slot_by_fanout[len(children)], base[node] = slot, slot - min_byte
            occupied.extend(bytes(max(0, slot + 2 * _ALPHABET_SIZE - len(occupied))))
            for byte, group in children.items():
                child = base[node] + byte
                occupied[child], check[child] = 1, node
                stack.append((child, depth + 1, group))

        def to_dense_array(entries: Mapping[int, int], default: int) -> np.ndarray:
            array = np.full(len(occupied), default, np.int32)
            array[list(entries)] = list(entries.values())
            return array

        return cls(
            to_dense_array(base, 0),
            to_dense_array(check, -1),
            to_dense_array(value, -1),
        )

    def matches(
        self, data: np.ndarray, limits: np.ndarray
    ) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """Yield ``(starts, length, values)`` for the keys found in ``data``, in order of increasing length.

        A match starting at ``i`` must end at or before ``limits[i]``.
        """
        starts = np.arange(len(data), dtype=np.int32)
        nodes = np.zeros(len(data), np.int32)
        length = 0
        while len(starts):
            children = self.base[nodes] + data[starts + length]
            has_transition = self.check[children] == nodes
            starts = starts[has_transition]
            nodes = children[has_transition]
            length = length + 1
            values = self.value[nodes]
            yield starts[values >= 0], length, values[values >= 0]
            in_bounds = starts + length < limits[starts]
            starts = starts[in_bounds]
            nodes = nodes[in_bounds]
