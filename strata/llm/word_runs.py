"""Periodic runs of words, such as a sentence pasted again and again, found on a grammar of each text.

A run is a stretch of consecutive words in which words one period apart are
equal, long enough to hold the period twice, and as long as it can be.

Half of the shortest run's words stand in it twice in a row of their own, so
only stretches covered by such repeated windows are searched.  Re-Pair turns
them into a grammar: the most frequent pair of neighbours becomes a new symbol
until no pair is left twice.  A run inside a symbol's words, but in neither of
its halves, crosses the boundary between them; such runs are computed once a
symbol and copied to all places where the grammar derives it.  The symbols left
in a stretch are joined by halves in the same way.  What lies inside a longer
run of the same period is no run of its own.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.texts import map_texts

MIN_WORDS = 12
_ODD = np.random.default_rng(0).integers(1 << 62, size=1 << 10, dtype="u8") * np.uint64(2) + np.uint64(1)


def repeated_stretches(ids: np.ndarray, window: int) -> np.ndarray:
    """Starts and ends of the stretches covered by windows of ``window`` words that occur more than once."""
    n = len(ids) - window + 1
    if n < 2:
        return np.zeros((0, 2), "i8")
    keys = np.zeros(n, "u8")
    for i in range(window):
        keys += ids[i : n + i] * _ODD[i]
    order = np.argsort(keys, kind="stable")
    same = np.flatnonzero(keys[order[1:]] == keys[order[:-1]])
    edges = np.zeros(len(ids) + 1, "i8")
    starts = np.union1d(order[same], order[same + 1])
    edges[starts] += 1
    edges[starts + window] -= 1
    covered = np.concatenate([[0], np.cumsum(edges) > 0])
    return np.flatnonzero(np.diff(covered)).reshape(-1, 2)


def re_pair(symbols: list[int], fresh: int) -> tuple[list[tuple[int, int]], list[int]]:
    """Make the most frequent pair of neighbours a new symbol, numbered from ``fresh``, until all pairs differ.

    A new symbol takes the place of its first word in ``symbols``; the other
    places become None.  Returns the pair behind each new symbol and a place
    where it stood.
    """
    n, rules, example = len(symbols), [], []
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    places = defaultdict(list)
    for at, pair in enumerate(zip(symbols, symbols[1:])):
        places[pair].append(at)
    queue = [(-len(some), pair) for pair, some in places.items() if len(some) > 1]
    heapify(queue)
    while queue:
        size, pair = heappop(queue)
        left, right = pair
        here = [at for at in places.pop(pair, ()) if symbols[at] == left and after[at] < n and symbols[after[at]] == right]
        if 1 < len(here) < -size:  # fewer by now, so others may come first
            places[pair] = here
            heappush(queue, (-len(here), pair))
        if len(here) < -size:
            continue
        new, touched = fresh + len(rules), set()
        rules.append(pair)
        example.append(here[0])
        for at in here:
            last = after[at]
            if symbols[at] != left or last == n or symbols[last] != right:
                continue  # overlapped the pair before it
            symbols[at], symbols[last] = new, None
            following, prior = after[last], before[at]
            after[at] = following
            if following < n:
                before[following] = at
                places[new, symbols[following]].append(at)
                touched.add((new, symbols[following]))
            if prior >= 0:
                places[symbols[prior], new].append(prior)
                touched.add((symbols[prior], new))
        for pair in touched:
            if len(places[pair]) > 1:
                heappush(queue, (-len(places[pair]), pair))
    return rules, example


def _extensions(words: list) -> list[int]:
    """For each place, how many words from there on equal the first ones."""
    n, first, end = len(words), 0, 0
    same = [n] * n
    for i in range(1, n):
        k = min(end - i, same[i - first]) if i < end else 0
        while i + k < n and words[k] == words[i + k]:
            k += 1
        if i + k > end:
            first, end = i, i + k
        same[i] = k
    return same


def _crossing(left: list, right: list, least: int) -> Iterator[tuple[int, int, int]]:
    """Repetitions over a boundary with a whole period after it: words before it, words after it, period."""
    ahead = [*_extensions(right), 0]
    back = _extensions([*left[::-1], None, *right[::-1], *left[::-1]])
    last = len(left) + 1 + len(right)
    for period in range(1, len(right) + 1):
        more = back[last - period] + ahead[period]
        if more >= period and more + period >= least:
            yield back[last - period], ahead[period] + period, period


def boundary_runs(words: list, middle: int, least: int) -> list[tuple[int, int, int]]:
    """Start, end and period of repetitions that cross ``middle`` and cannot grow inside ``words``."""
    left, right = words[:middle], words[middle:]
    found = [(middle - a, middle + b, period) for a, b, period in _crossing(left, right, least)]
    return found + [(middle - b, middle + a, period) for a, b, period in _crossing(right[::-1], left[::-1], least)]


def grammar_runs(words: list[int], fresh: int, least: int) -> Iterator[tuple[int, int, int]]:
    """Repetitions of a word sequence, every run among them; negative ids are ends of stretches and each occur once."""
    symbols = list(words)
    rules, example = re_pair(symbols, fresh)
    sizes: list[int] = []

    def size(symbol: int) -> int:
        return sizes[symbol - fresh] if symbol >= fresh else 1

    for left, right in rules:
        sizes.append(size(left) + size(right))
    places = defaultdict(list)
    stretch: list[int] = []
    for at, symbol in enumerate([*symbols, -1]):
        if symbol is None:
            continue
        if symbol >= 0:
            stretch.append(at)
            places[symbol].append(at)
            continue
        parts = [(0, len(stretch))]
        stretch.append(at)
        for a, b in parts:  # grows while it is read
            middle = (a + b) // 2
            start, end = stretch[a], stretch[b]
            if b - a > 1 and end - start >= least:
                parts += [(a, middle), (middle, b)]
                for s, e, period in boundary_runs(words[start:end], stretch[middle] - start, least):
                    yield start + s, start + e, period
        stretch = []
    for symbol in range(fresh + len(rules) - 1, fresh - 1, -1):
        here, (left, right) = places.pop(symbol, []), rules[symbol - fresh]
        if size(symbol) < least:
            continue
        places[left] += here
        places[right] += [at + size(left) for at in here]
        start = example[symbol - fresh]
        for s, e, period in boundary_runs(words[start : start + size(symbol)], size(left), least):
            for at in here:
                yield at + s, at + e, period


def longest_only(found: Iterator[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The runs among repetitions: each stretch with its smallest period, and none inside another of that period."""
    periods: dict[tuple[int, int], int] = {}
    for start, end, period in found:
        periods[start, end] = min(period, periods.get((start, end), period))
    runs, reach, of = [], 0, 0
    for period, start, end in sorted(((p, s, e) for (s, e), p in periods.items()), key=lambda r: (r[0], r[1], -r[2])):
        if period != of or end > reach:
            runs.append((start, end, period))
            of, reach = period, end
    return sorted(runs, key=lambda r: (r[0], r[2]))


def runs_of(words: list, least: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """Start, end and period of every run of at least ``least`` words and two periods, by start, then period."""
    numbers = defaultdict(count().__next__)
    ids = np.fromiter(map(numbers.__getitem__, words), "u8", len(words))
    stretches = [(a, b) for a, b in repeated_stretches(ids, (least + 1) // 2).tolist() if b - a >= least]
    if not stretches:
        return []
    joined: list[int] = []
    starts, shifts = [], []
    for i, (a, b) in enumerate(stretches):
        starts.append(len(joined))
        shifts.append(a - len(joined))
        joined += [*ids[a:b].tolist(), -2 - i]
    found = longest_only(grammar_runs(joined, len(numbers), least))
    moved = [(start, end, period, shifts[bisect_right(starts, start) - 1]) for start, end, period in found]
    return sorted(((s + by, e + by, period) for s, e, period, by in moved), key=lambda r: (r[0], r[2]))


def find_runs(docs: DataFrame, least: int = MIN_WORDS) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` (start, length and period in words) and ``collapsed`` of every row.

    ``collapsed`` is the text's words, joined by spaces, without those that a run
    repeats: of each run, its first period stays.  Null and empty texts have no
    words and no runs; repeated rows are repeated.
    """

    def start():
        def of(text: str) -> tuple:
            words = text.encode().split()  # for bytes, ASCII white space only
            runs = runs_of(words, least)
            if runs:
                stays = np.ones(len(words), bool)
                for first, end, period in runs:
                    stays[first + period : end] = False
                kept = [words[i] for i in np.flatnonzero(stays).tolist()]
            else:
                kept = words
            return len(words), [(first, end - first, period) for first, end, period in runs], b" ".join(kept).decode()

        return of

    return map_texts(docs, start, "n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per row: how many runs its text has, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the smallest
    period; without runs its columns are null.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return find_runs(docs).withColumn("_longest", longest).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        (-F.col("_longest.start")).alias("start"),
        F.col("_longest.length").alias("length"),
        (-F.col("_longest.period")).alias("period"),
        F.expr("1000 * _longest.length div -_longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
