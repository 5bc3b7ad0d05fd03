"""Minimal perfect hashing of many 64-bit keys, in blocks that are built apart from one another.

In a block's first round, every key is sent to one of twice as many places; keys that are alone
there are settled, and the rest go to the next round with places of its own. The settled places
of all rounds, counted in order, number the block's keys without gaps.
"""

from __future__ import annotations

import numpy as np

from transitlake.llm.hashing import mixed

_STEP = 0x9E3779B97F4A7C15


def _places(keys: np.ndarray, turn: int, sizes: np.ndarray | int) -> np.ndarray:
    return (mixed(keys + np.uint64(_STEP * (turn + 1) % 2**64)) % np.asarray(sizes, np.uint64)).astype(np.int64)


def build_block(keys: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Sizes of the rounds, the settled places of all rounds as booleans, and the keys in order of their numbers.

    `keys` are distinct.
    """
    rest, sizes, settled, ordered = keys.astype(np.uint64), [], [], []
    while len(rest):
        size = 2 * len(rest)
        at = _places(rest, len(sizes), size)
        hits = np.bincount(at, minlength=size)
        alone = hits[at] == 1
        ordered.append(rest[alone][np.argsort(at[alone])])
        settled.append(hits == 1)
        sizes.append(size)
        rest = rest[~alone]
    return sizes, np.concatenate([np.zeros(0, bool), *settled]), np.concatenate([np.zeros(0, np.uint64), *ordered])


class PerfectHash:
    """Numbers the keys of several blocks from 0, each block after the one before it."""

    def __init__(self, blocks: list[int], all_blocks: int, sizes: list[list[int]], settled: list[np.ndarray]):
        """`blocks` are the numbers of the blocks given, out of `all_blocks`."""
        self.all_blocks = all_blocks
        rounds = max(map(len, sizes), default=0)
        self.sizes = np.zeros((all_blocks, rounds), np.int64)
        for block, own in zip(blocks, sizes, strict=True):
            self.sizes[block, : len(own)] = own
        given = self.sizes[blocks].ravel()
        self.starts = np.zeros((all_blocks, rounds), np.int64)
        self.starts[blocks] = (np.cumsum(given) - given).reshape(len(blocks), rounds)
        places = np.concatenate([np.zeros(0, bool), *settled])
        self.numbers = np.where(places, np.cumsum(places) - 1, -1).astype(np.int32)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; -1, or another key's number, for keys that were not given."""
        keys = keys.astype(np.uint64)
        block = block_of(keys, self.all_blocks)
        found = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for turn in range(self.sizes.shape[1]):
            size = self.sizes[block[left], turn]
            left, size = left[size > 0], size[size > 0]
            number = self.numbers[self.starts[block[left], turn] + _places(keys[left], turn, size)]
            found[left] = number
            left = left[number < 0]
        return found


def block_of(keys: np.ndarray, blocks: int) -> np.ndarray:
    """The block of each key."""
    return (mixed(keys.astype(np.uint64)) % np.uint64(blocks)).astype(np.int64)
