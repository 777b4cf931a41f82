"""Runs: stretches of a text in which the same words come round again and again.

A run has a period q: words q apart are equal, at least twice round, and no neighbouring word
continues it. Runs are found on a grammar of the texts.

*Re-Pair* replaces pairs of symbols that occur more than once by a new symbol, until no pair
does. Pairs are replaced in passes; where two overlap, the more frequent one is. What remains of
a text is halved again and again. So each boundary between two words splits one symbol.

A run lies within some symbol and crosses its split. So it is enough to look for the runs that
cross the split of each symbol, once per symbol, however often the symbol occurs. What is found
holds wherever the symbol stands. There it may be part of a longer run that a larger symbol
shows, so in the end only the longest stretches count.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ordertally.llm.frames import add_text_columns
from ordertally.llm.words import Words, join_words, mix, number, split_words, text_array

LEAST_WORDS = 12
# Words q apart are equal for at least LEAST_WORDS / 2 words in a row. So around each of these
# words, GRAM words from it on or up to it are the same q words away.
GRAM = 4
CANDIDATES = 1 << 21  # candidates that are examined at once

PRIME = (1 << 31) - 1
BASES = 1_482_336_077, 715_827_919


@dataclass
class Symbols:
    """Symbols of the grammar by one place each: words ``low`` to ``high``, split at ``split``.
    ``rule`` and ``place`` list where else they start."""

    low: np.ndarray
    split: np.ndarray
    high: np.ndarray
    rule: np.ndarray
    place: np.ndarray


def build_grammar(ids: np.ndarray, bounds: np.ndarray) -> Symbols:
    """Compress the words ``ids`` of several texts, text d being ``bounds[d]`` to ``bounds[d + 1]``."""
    symbol, start, end = ids.copy(), np.arange(len(ids)), np.arange(1, len(ids) + 1)
    follows = np.ones(len(ids), dtype=bool)  # whether the next symbol can make a pair with this one
    follows[bounds[1:][bounds[1:] > 0] - 1] = False
    free = int(ids.max(initial=-1)) + 1
    outside = np.ones(len(ids), dtype=bool)  # words that do not start the second half of a symbol
    low, split, high, rule, place = [], [], [], [], []
    rules = 0
    while follows.any():
        at = np.flatnonzero(follows)
        pair = number(symbol[at] << 32 | symbol[at + 1])
        count = np.bincount(pair)[pair]
        follows[at[count < 2]] = False  # a pair that occurs once stays so
        rank = np.zeros(len(symbol) + 2, dtype=np.int64)
        rank[at + 1] = np.where(count < 2, 0, count * len(ids) + pair + 1)
        chosen = (rank[1:-1] > 0) & (rank[1:-1] >= rank[:-2]) & (rank[1:-1] >= rank[2:])
        # In a row of equal symbols every second pair is replaced.
        first = np.flatnonzero(chosen & ~np.concatenate(([False], chosen[:-1])))
        left = np.flatnonzero(chosen)
        left = left[(left - first[np.searchsorted(first, left, "right") - 1]) % 2 == 0]
        if len(left):
            _, one, which = np.unique(rank[left + 1], return_index=True, return_inverse=True)
            low.append(start[left[one]])
            split.append(start[left[one] + 1])
            high.append(end[left[one] + 1])
            rule.append(rules + which)
            place.append(start[left])
            outside[start[left + 1]] = False
            symbol[left] = free + rules + which
            end[left], follows[left] = end[left + 1], follows[left + 1]
            rules += len(one)
        symbol, start, end, follows = (np.delete(column, left + 1) for column in (symbol, start, end, follows))
        able = follows | np.concatenate(([False], follows[:-1]))
        symbol, start, end, follows = symbol[able], start[able], end[able], follows[able]
    # Halve what is left: symbol i of a text ends up split off together with as many symbols on
    # either side as the largest power of two that divides i.
    tops = np.flatnonzero(outside)
    first, last = np.searchsorted(tops, bounds[:-1]), np.searchsorted(tops, bounds[1:])
    text = np.repeat(np.arange(len(first)), last - first)
    nth = np.arange(len(tops)) - first[text]
    inner = np.flatnonzero(nth > 0)
    reach = nth[inner] & -nth[inner]
    low.append(tops[inner - reach])
    split.append(tops[inner])
    high.append(np.append(tops, len(ids))[np.minimum(inner + reach, last[text[inner]])])
    rule.append(rules + np.arange(len(inner)))
    place.append(low[-1])
    return Symbols(*(np.concatenate(parts) for parts in (low, split, high, rule, place)))


class Matcher:
    """Compares stretches of words by their remainders modulo a prime, to two bases."""

    def __init__(self, ids: np.ndarray):
        self.sides = []
        for base in BASES:
            powers = np.ones(1, dtype=np.uint64)
            while len(powers) <= len(ids):
                powers = np.concatenate((powers, powers * np.uint64(pow(base, len(powers), PRIME)) % PRIME))
            values = mix(ids.astype(np.uint64) + np.uint64(base)) % PRIME * powers[:len(ids)] % PRIME
            self.sides.append((powers, np.concatenate(([0], np.cumsum(values) % PRIME)).astype(np.uint64)))

    def equal(self, at: np.ndarray, gap: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether ``length`` words from ``at`` on equal those ``gap`` words later."""
        same = np.ones(len(at), dtype=bool)
        for powers, sums in self.sides:
            here = (sums[at + length] + PRIME - sums[at]) % PRIME * powers[gap] % PRIME
            same &= here == (sums[at + gap + length] + PRIME - sums[at + gap]) % PRIME
        return same

    def extend(self, at: np.ndarray, gap: np.ndarray, most: np.ndarray, back: bool) -> np.ndarray:
        """How many words from ``at`` on (or before it, with ``back``) equal those ``gap`` later,
        ``most`` at most."""
        length = np.zeros(len(at), dtype=np.int64)
        step = 1 << int(most.max(initial=0)).bit_length()
        while step:
            more = np.flatnonzero(length + step <= most)
            begin = at[more] - length[more] - step if back else at[more] + length[more]
            length[more[self.equal(begin, gap[more], np.full(len(more), step))]] += step
            step >>= 1
        return length


def _ranges(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of several ranges, and for each the range that it comes from."""
    sizes = np.maximum(last - first, 0)
    owner = np.repeat(np.arange(len(first)), sizes)
    return np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + first[owner], owner


def _crossing(ids: np.ndarray, symbols: Symbols) -> tuple[np.ndarray, ...]:
    """Runs that cross the split of each symbol, within it: symbol, start, end and period."""
    empty = (np.empty(0, np.int64),) * 4
    if len(ids) < LEAST_WORDS:
        return empty
    pairs = number(ids[:-1] << 32 | ids[1:])
    grams = number(pairs[:-2] << 32 | pairs[2:])
    repeated = np.flatnonzero(np.bincount(grams)[grams] > 1)
    known = np.zeros(len(ids), dtype=bool)
    known[repeated] = True
    keys = np.sort(grams[repeated] * len(ids) + repeated)
    probes = []
    # A run of period q across the split b repeats word b - q at b, or word b - 1 at b - 1 + q.
    for offset, earlier in ((0, True), (1 - GRAM, True), (-1, False), (-GRAM, False)):
        x = symbols.split + offset
        able = np.flatnonzero((x >= symbols.low) & (x + GRAM <= symbols.high) & (symbols.high - symbols.low >= LEAST_WORDS))
        able = able[known[x[able]]]
        x, low, high = x[able], symbols.low[able], symbols.high[able]
        most = (high - low) // 2
        reach = (np.maximum(low, x - most), x) if earlier else (x + 1, np.minimum(x + most, high - GRAM) + 1)
        first, last = (np.searchsorted(keys, grams[x] * len(ids) + end) for end in reach)
        probes.append((able, x, first, last, np.full(len(able), earlier)))
    symbol, x, first, last, earlier = (np.concatenate(column) for column in zip(*probes))
    matcher, found = Matcher(ids), [empty]
    share = np.cumsum(np.maximum(last - first, 0)) // CANDIDATES
    for part in np.split(np.arange(len(symbol)), np.flatnonzero(np.diff(share)) + 1):
        place, owner = _ranges(first[part], last[part])
        owner = part[owner]
        there, of = keys[place] % len(ids), symbol[owner]
        period = np.abs(x[owner] - there)
        at = np.where(earlier[owner], symbols.split[of] - period, symbols.split[of] - 1)
        inside = (at >= symbols.low[of]) & (at + period < symbols.high[of])
        inside[inside] = ids[at[inside]] == ids[(at + period)[inside]]
        of, period, at = of[inside], period[inside], at[inside]
        start = at - matcher.extend(at, period, at - symbols.low[of], back=True)
        end = at + period + matcher.extend(at, period, symbols.high[of] - period - at, back=False)
        runs = end - start >= np.maximum(LEAST_WORDS, 2 * period)
        found.append(tuple(column[runs] for column in (of, start, end, period)))
    return _smallest_periods(*(np.concatenate(column) for column in zip(*found)))


def _smallest_periods(symbol: np.ndarray, start: np.ndarray, end: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, ...]:
    """Keep one row for each stretch of a symbol, the one with the smallest period."""
    order = np.lexsort((period, end, start, symbol))
    rows = symbol[order], start[order], end[order], period[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = np.any([np.diff(column) != 0 for column in rows[:3]], axis=0)
    return tuple(column[new] for column in rows)


def find_runs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of all runs, in the order of start and period."""
    ids = words.ids()
    symbols = build_grammar(ids, words.bounds)
    symbol, start, end, period = _crossing(ids, symbols)
    # Where else the symbols stand.
    order = np.argsort(symbols.rule, kind="stable")
    rule, place = symbols.rule[order], symbols.place[order]
    use, run = _ranges(np.searchsorted(rule, symbol), np.searchsorted(rule, symbol, "right"))
    moved = place[use] - symbols.low[symbol[run]]
    start, end, period = start[run] + moved, end[run] + moved, period[run]
    # Drop stretches within longer ones of the same period.
    order = np.lexsort((-end, start, period))
    start, end, period = start[order], end[order], period[order]
    reached = np.maximum.accumulate(end + period * (len(ids) + 1))
    longest = np.ones(len(end), dtype=bool)
    longest[1:] = end[1:] + period[1:] * (len(ids) + 1) > reached[:-1]
    _, start, end, period = _smallest_periods(np.zeros(longest.sum(), np.int64), start[longest], end[longest], period[longest])
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def collapse_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Find the runs of each text and reduce each to its first round.

    A run has at least LEAST_WORDS words and twice its period, which is the smallest possible.
    Adds to ``docs``: ``runs``, a list of ``start`` (number of the first word, from 0), ``length``
    and ``period`` in words, ordered by start and period; and ``collapsed_text``, the words that
    lie in no run or in the first period of each run that has them, joined by one space. A null
    text has no words. Columns of ``docs`` with these names are replaced.
    """

    def compute(texts: pa.Array) -> list[pa.Array]:
        words = split_words(texts)
        start, end, period = find_runs(words)
        dropped = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(dropped, start + period, 1)
        np.subtract.at(dropped, end, 1)
        data, offsets, _ = join_words(words, np.cumsum(dropped[:-1]) == 0)
        of_text = np.searchsorted(start, words.bounds)
        own = start - np.repeat(words.bounds[:-1], np.diff(of_text))
        runs = pa.StructArray.from_arrays([pa.array(own), pa.array(end - start), pa.array(period)],
                                          ["start", "length", "period"])
        return [pa.ListArray.from_arrays(pa.array(of_text, pa.int32()), runs), text_array(data, offsets)]

    return add_text_columns(docs, "runs array<struct<start: long, length: long, period: long>>, "
                            "collapsed_text string", compute, text)
