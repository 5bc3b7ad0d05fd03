"""Find stretches of a text that repeat the same few words over and over.

All places of a text are sorted by the words that follow them (a suffix array), with the
count of words that neighbours in that order share (the LCP array). Each LCP value splits the
places around it into two sides that share exactly so many words, its depth. For every place
of the smaller side it is asked whether the place one depth further on, or one depth back,
stands on the other side. If so, the two form a square: a phrase that comes twice in a row and
does not go on. Rotating the square to the left gives the whole run. So each run is found at
its right end, in n log n steps, without a tree.

Texts are worked on many at a time, as one long array in which no two texts share a word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from itertools import compress, count

import numpy as np
from pyspark.sql import DataFrame

from transitlake.llm.rows import add_text_columns

#: A run is at least so many words long, and repeats its period so many times.
MIN_WORDS, MIN_REPEATS = 6, 4

#: Texts are joined until they hold so many words; each takes about 150 bytes meanwhile.
WORDS_AT_ONCE = 250_000

#: Places that are asked for their counterpart at a time.
PLACES_AT_ONCE = 2_000_000


def ranked_places(symbols: np.ndarray) -> list[np.ndarray]:
    """Ranks of all places by their next 1, 2, 4 ... symbols, until all ranks differ.

    Places that agree so far share a rank, which is where their group starts in sorted order.
    Each list has one more entry, -1, for the end. Only places that still agree are sorted again.
    """
    n, step = len(symbols), 1
    order = np.argsort(symbols, kind="stable")
    keys, old, rank = symbols[order], np.zeros(n, np.int64), np.full(n + 1, -1, np.int32 if n < 2**31 else np.int64)
    levels = []
    while True:
        new = np.append(True, keys[1:] != keys[:-1])
        starts = np.flatnonzero(new)
        outer = np.flatnonzero(np.append(True, old[1:] != old[:-1]))  # where groups of the last level start
        within = starts - outer[np.searchsorted(outer, starts, "right") - 1]
        sizes = np.diff(starts, append=len(keys))
        own = np.repeat(old[starts] + within, sizes)
        rank = rank.copy()
        rank[order] = own
        levels.append(rank)
        open_ = np.repeat(sizes > 1, sizes)
        if not open_.any():
            return levels
        order, old = order[open_], own[open_]
        keys = old * (n + 1) + rank[np.minimum(order + step, n)] + 1
        again = np.argsort(keys, kind="stable")
        order, keys, step = order[again], keys[again], 2 * step


def _shared_before(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols directly before places `a` and `b` (a < b) are the same."""
    shared = np.zeros(len(a), np.int64)
    for k in reversed(range(len(levels) - 1)):
        back = a - shared - (1 << k)
        shared += ((back >= 0) & (levels[k][np.maximum(back, 0)] == levels[k][np.maximum(back, 0) + b - a])) * (1 << k)
    return shared


def _shared_after(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols from places `a` and `b` on are the same."""
    shared = np.zeros(len(a), np.int64)
    for k in reversed(range(len(levels) - 1)):
        shared += (levels[k][a + shared] == levels[k][b + shared]) * (1 << k)
    return shared


def _sides(lcp: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first and last sorted place that belong to each border's LCP interval.

    Of equal values in one interval, each border ends before the next one, so that every two
    places are on different sides of one border only.
    """
    reach = np.diff(np.flatnonzero(np.append(lcp, 0) == 0)).max(initial=1)
    minima = [np.append(lcp, 0)]  # minima[k][i]: the least of 2**k values from i on
    while 2 << len(minima) - 1 <= reach:
        half, last = 1 << len(minima) - 1, minima[-1]
        minima.append(np.minimum(last, np.append(last[half:], np.zeros(half, last.dtype))))
    value, low, high = lcp[borders], borders.copy(), borders + 1
    for k in reversed(range(len(minima))):
        block = np.maximum(low - (1 << k), 0)
        low -= ((low >= 1 << k) & (minima[k][block] >= value)) * (1 << k)
        high += (minima[k][np.minimum(high, len(lcp))] > value) * (1 << k)
    return low - 1, high - 1


def find_runs(symbols: np.ndarray) -> np.ndarray:
    """Rows of start, length and smallest period of each run, by start and then period.

    `symbols` are whole numbers. No neighbour of a run could join it without breaking the period.
    """
    none = np.zeros((0, 3), np.int64)
    if len(symbols) < MIN_WORDS:
        return none
    levels = ranked_places(symbols)
    rank = levels[-1][:-1].astype(np.int64)
    places = np.empty(len(rank), np.int64)
    places[rank] = np.arange(len(rank))
    borders = np.flatnonzero(levels[0][places[1:]] == levels[0][places[:-1]]) + 1
    if not len(borders):
        return none
    lcp = np.zeros(len(rank), np.int64)
    lcp[borders] = _shared_after(levels, places[borders - 1], places[borders])
    first, last = _sides(lcp, borders)
    left = borders - first <= last - borders + 1  # whether the left side is the smaller one
    begin, size = np.where(left, first, borders), np.where(left, borders - first, last - borders + 1)
    other = np.where(left, borders, first), np.where(left, last, borders - 1)
    found, ends = [none], np.cumsum(size)
    cuts = [0, *np.searchsorted(ends, np.arange(PLACES_AT_ONCE, ends[-1], PLACES_AT_ONCE), "right").tolist(), len(borders)]
    for a, b in zip(cuts, cuts[1:], strict=False):
        counts = size[a:b]
        border = np.repeat(np.arange(a, b), counts)
        sorted_place = np.arange(len(border)) - np.repeat(np.cumsum(counts) - counts, counts) + begin[border]
        place, depth = places[sorted_place], lcp[borders[border]]
        for way in (depth, -depth):
            there = place + way
            inside = (there >= 0) & (there < len(rank))
            at = rank[np.where(inside, there, 0)]
            square = np.flatnonzero(inside & (at >= other[0][border]) & (at <= other[1][border]))
            start, period = np.minimum(place, there)[square], depth[square]
            more = _shared_before(levels, start, start + period)
            found.append(np.stack([start - more, more + 2 * period, period], axis=1))
    runs = np.concatenate(found)
    runs = runs[runs[:, 1] >= np.maximum(MIN_WORDS, MIN_REPEATS * runs[:, 2])]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    smallest = np.append(True, (np.diff(runs[:, :2], axis=0) != 0).any(axis=1))[: len(runs)]  # a multiple of a period is one too
    runs = runs[smallest]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _texts_at_once(texts: Sequence[str]):
    """Word lists of successive texts, so many together as WORDS_AT_ONCE allows."""
    group, size = [], 0
    for text in texts:
        words = text.encode("utf-8", "surrogatepass").split()  # bytes are split at ASCII white space only
        if group and size + len(words) > WORDS_AT_ONCE:
            yield group
            group, size = [], 0
        group.append(words)
        size += len(words)
    if group:
        yield group


def add_periodic_runs(docs: DataFrame) -> DataFrame:
    """`docs` with `n_words`, `runs` and `collapsed`, from each whole `text`.

    Words lie between ASCII white space and are numbered from 0. `runs` lists start, length and
    period in words, by start and then period. `collapsed` joins by single spaces the words that
    stay when each run keeps one period. A NULL or empty text has no words, no runs and an empty
    `collapsed`. Repeated rows are each returned. Columns of these names are replaced, others
    kept. Time grows with n log n of a text's words; a text has to fit into one worker.
    """

    def compute(texts):
        sizes, runs, collapsed = [], [], []
        for group in _texts_at_once(texts):
            numbers = defaultdict(count().__next__)
            ids = [np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)) + (i << 40) for i, words in enumerate(group)]
            starts = np.cumsum([0, *map(len, ids)])
            found = find_runs(np.concatenate(ids))
            cuts = np.searchsorted(found[:, 0], starts)
            for i, words in enumerate(group):
                own = found[cuts[i] : cuts[i + 1]] - [starts[i], 0, 0]
                kept = words
                if len(own):
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, own[:, 0] + own[:, 2], 1)
                    np.add.at(change, own[:, 0] + own[:, 1], -1)
                    kept = compress(words, (np.cumsum(change) == 0).tolist())
                sizes.append(len(words))
                runs.append([dict(zip(("start", "length", "period"), r, strict=True)) for r in own.tolist()])
                collapsed.append(b" ".join(kept).decode("utf-8", "surrogatepass"))
        return sizes, runs, collapsed

    return add_text_columns(docs, "n_words long, runs array<struct<start long, length long, period long>>, collapsed string", compute)
