"""Stretches of text that repeat with a fixed period, such as looped phrases.

A run is a stretch of words with smallest period q, at least ``MIN_PERIODS``
periods and ``MIN_WORDS`` words long, that no neighbouring word extends. All
runs of a text are found from its Lyndon roots: in every run some word of the
first period starts a longest Lyndon word of exactly one period, in one of the
two orders of the alphabet. Each such root is extended to both sides by the
longest common extensions of its two ends, which suffix trees of the text and
of its reversal answer in constant time.

Few texts have runs, so the trees are built only for stretches where each word
lies in a window of words that comes again close by, as all words of a run do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_WORDS, MIN_PERIODS = 24, 3
#: Words that a run always has in common with itself moved by one period.
WINDOW_STEPS = 4
WINDOW = 1 << WINDOW_STEPS
#: Texts given back together.
ROWS_AT_ONCE, BYTES_AT_ONCE = 2_000, 1 << 25


class SuffixTree:
    """Suffix tree of a sequence of whole numbers from 1 on, built from left to
    right by Ukkonen's method, with an Euler tour that tells how much any two
    suffixes have in common."""

    def __init__(self, values: np.ndarray):
        self.size, self.width = len(values), int(values.max(initial=0)) + 1
        self._tour(*self._build([*values.tolist(), 0]))

    def _build(self, text: list[int]) -> tuple[dict[int, int], list[int], list[int]]:
        """Children by ``node * width + first symbol``, and where in the text the
        edge to each node starts and stops. The 0 at the end makes each suffix a leaf."""
        width, end = self.width, len(text)
        child: dict[int, int] = {}
        start, stop, link = [0], [0], [0]  # node 0 is the root
        node, edge, along, open_suffixes = 0, 0, 0, 0
        for i, symbol in enumerate(text):
            open_suffixes += 1
            waiting = 0
            while open_suffixes:
                if not along:
                    edge = i
                key = node * width + text[edge]
                below = child.get(key)
                if below is None:
                    child[key] = len(start)
                    start.append(i)
                    stop.append(end)
                    link.append(0)
                    if waiting:
                        link[waiting] = node
                        waiting = 0
                else:
                    first = start[below]
                    length = min(stop[below], i + 1) - first
                    if along >= length:
                        node, edge, along = below, edge + length, along - length
                        continue
                    if text[first + along] == symbol:
                        if waiting:
                            link[waiting] = node
                        along += 1
                        break
                    split = len(start)
                    start += (first, i)
                    stop += (first + along, end)
                    link += (0, 0)
                    child[key] = split
                    child[split * width + symbol] = split + 1
                    start[below] = first + along
                    child[split * width + text[first + along]] = below
                    if waiting:
                        link[waiting] = split
                    waiting = split
                open_suffixes -= 1
                if node:
                    node = link[node]
                elif along:
                    along -= 1
                    edge = i - open_suffixes + 1
        return child, start, stop

    def _tour(self, child: dict[int, int], start: list[int], stop: list[int]) -> None:
        """Walks the tree with children in order of their symbols. Of the tour's
        depths only the least between two leaves matters, so only that is kept."""
        nodes = len(start)
        keys = np.fromiter(child.keys(), np.int64, len(child))
        below = np.fromiter(child.values(), np.int64, len(child))
        order = np.argsort(keys)
        above, below = (keys[order] // self.width), below[order]
        firsts = np.searchsorted(above, np.arange(nodes + 1)).tolist()
        below = below.tolist()
        end = self.size + 1
        suffixes, between = [], []
        stack = [(0, 0, 0)]
        while stack:
            node, depth, meet = stack.pop()
            reached = depth + stop[node] - start[node]
            first, last = firsts[node], firsts[node + 1]
            if first == last:
                suffixes.append(end - reached)
                between.append(meet)
                continue
            for i in range(last - 1, first, -1):
                stack.append((below[i], reached, reached))
            stack.append((below[first], reached, meet))
        self.rank = np.empty(end, np.int64)
        self.rank[suffixes] = np.arange(end)
        self.least = [np.array(between, np.int64)]
        while 2 << len(self.least) - 1 <= end:
            half = 1 << len(self.least) - 1
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of values that the suffixes starting at ``a`` and ``b`` share;
        no start is paired with itself."""
        a, b = self.rank[a], self.rank[b]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        found = np.empty(len(a), np.int64)
        for step in np.unique(level):
            own = level == step
            found[own] = np.minimum(self.least[step][low[own]], self.least[step][high[own] - (1 << int(step))])
        return found


def next_smaller(values: list[int]) -> np.ndarray:
    """For each value the place of the next smaller one after it, or the length."""
    size = len(values)
    following = [size] * size
    for i in range(size - 2, -1, -1):
        own, j = values[i], i + 1
        while j < size and values[j] > own:
            j = following[j]
        following[i] = j
    return np.array(following, np.int64)


def all_runs(values: np.ndarray) -> np.ndarray:
    """Rows (start, length, period) of every maximal stretch of at least two
    periods in a sequence of whole numbers from 1 on, by start and period."""
    size = len(values)
    if size < 2:
        return np.zeros((0, 3), np.int64)
    ahead, behind = SuffixTree(values), SuffixTree(values[::-1])
    rank = ahead.rank[:size]
    starts = np.tile(np.arange(size), 2)
    # A suffix's longest Lyndon word ends where the next smaller suffix starts.
    ends = np.concatenate([next_smaller(rank.tolist()), next_smaller((-rank).tolist())])
    starts, ends = starts[ends < size], ends[ends < size]
    periods = ends - starts
    first = starts - behind.common(size - starts, size - ends)
    length = ends + ahead.common(starts, ends) - first
    found = np.stack([first, length, periods], axis=1)[length >= 2 * periods]
    return np.unique(found[:, [0, 2, 1]], axis=0)[:, [0, 2, 1]]


def near_repeats(codes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Stretches (start, end) outside which there can be no run.

    A run and its copy one period further on share at least ``WINDOW`` words,
    and together they cover it. So each word of a run lies in a window that
    comes again within a period, a third of the run's stretch at most."""
    if len(codes) < MIN_WORDS:
        return
    windows = codes
    for step in range(WINDOW_STEPS):
        windows = (windows[:-(1 << step)] * np.uint64(0x9E3779B97F4A7C15)) ^ (windows[1 << step:] + (windows[1 << step:] >> np.uint64(29)))
    order = np.argsort(windows, kind="stable")
    gaps = np.where(windows[order[1:]] == windows[order[:-1]], np.diff(order), len(codes))
    if gaps.min() >= len(codes):
        return
    nearest = np.full(len(windows), len(codes))
    nearest[order[1:]] = gaps
    nearest[order[:-1]] = np.minimum(nearest[order[:-1]], gaps)
    open_parts = [(0, len(codes))]
    while open_parts:
        start, end = open_parts.pop()
        if end - start < MIN_WORDS:
            continue
        marked = np.flatnonzero(nearest[start:end - WINDOW + 1] * MIN_PERIODS <= end - start) + start
        if not len(marked):
            continue
        cuts = np.flatnonzero(np.diff(marked) > WINDOW)
        parts = list(zip(marked[np.append(0, cuts + 1)].tolist(), (marked[np.append(cuts, -1)] + WINDOW).tolist()))
        if parts == [(start, end)]:
            yield start, end
        else:
            open_parts += parts


def word_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """Runs (start, length, period) of a text's words, by start and period."""
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    found = []
    for start, end in near_repeats(codes):
        numbers: dict[bytes, int] = {}
        values = np.array([numbers.setdefault(w, len(numbers) + 1) for w in words[start:end]])
        for first, length, period in all_runs(values).tolist():
            if length >= max(MIN_WORDS, MIN_PERIODS * period):
                found.append((start + first, length, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, without those that lie in a run but after its first period."""
    if runs:
        steps = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            steps[start + period] += 1
            steps[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(steps[:-1]) == 0)]
    return b" ".join(words)


def find_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``runs`` (array of start, length and period in words, by
    start and then period) and ``collapsed`` (the text with each run cut down to
    its first period and one space between words) in place of the text.

    Words are what ASCII white space separates. A null or empty text has no
    runs and collapses to an empty one. Repeated rows are treated alike; input
    columns named runs or collapsed are replaced.
    """
    kept = [c for c in docs.columns if c.lower() not in (text.lower(), "runs", "collapsed")]
    record = F.struct(*[F.col(f"`{c}`") for c in kept], F.lit(0).alias("_")).alias("record")
    rows = docs.select(record, F.col(f"`{text}`").alias("text"))
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, texts, first, size = [], [], 0, 0
            for i, body in enumerate(batch.column("text")):
                words = (body.as_py() or "").encode().split()
                own = word_runs(words)
                runs.append([{"start": s, "length": n, "period": p} for s, n, p in own])
                texts.append(collapsed(words, own))
                size += len(texts[-1])
                if i + 1 == batch.num_rows or len(texts) == ROWS_AT_ONCE or size > BYTES_AT_ONCE:
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("record").slice(first, len(texts)), pa.array(runs, kind), pa.array(texts, pa.binary()).cast(pa.string())],
                        names=["record", "runs", "collapsed"])
                    runs, texts, first, size = [], [], i + 1, 0

    shape = rows.select("record", F.lit(None).cast("array<struct<start: long, length: long, period: long>>").alias("runs"),
                        F.lit(None).cast("string").alias("collapsed")).schema
    found = rows.mapInArrow(find, shape)
    return found.select(*[F.col("record").getField(c).alias(c) for c in kept], "runs", "collapsed")


def strongest_run(runs: str = "runs") -> Column:
    """The run with the most periods (ties: the first, then the shortest period), null if there is none."""
    def better(a: Column, b: Column) -> Column:
        left, right = a.length * b.period, b.length * a.period
        return F.when(left > right, -1).when(left < right, 1).when(a.start < b.start, -1).when(a.start > b.start, 1) \
            .when(a.period < b.period, -1).when(a.period > b.period, 1).otherwise(0)

    return F.get(F.array_sort(runs, better), F.lit(0))
