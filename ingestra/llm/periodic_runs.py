"""Periodic runs: stretches of words that repeat with a fixed period, as stuck generators write them.

A run of period q and at least ``copies`` periods matches itself shifted by q over
``copies - 1`` periods.  That overlap is guaranteed, so periods are searched in bands
from p to 2p - 1 words, each with an index of word sequences as long as the overlap
of its shortest run.  Such a sequence is longer than any period of its band, hence
inside a run it comes back after exactly one period and never earlier, and the next
occurrence in the same text is the only one to look at.  Each pair of
occurrences is a seed on the diagonal of its lag and is extended both ways; a table
of how far each lag has been covered keeps a run from being extended twice.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_STEP = 64


def _pair_names(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One number for each pair of numbers, equal exactly for equal pairs."""
    return np.unique(left.astype(np.int64) << 32 | right, return_inverse=True)[1]


def _matching(words: np.ndarray, start: int, lag: int, step: int) -> int:
    """How many words from ``start`` on, in direction ``step``, equal the word ``lag`` later."""
    total, size = 0, _STEP
    while True:
        if step > 0:
            a = words[start + total:start + total + size]
            b = words[start + total + lag:start + total + lag + size]
            a = a[:len(b)]
        else:
            end = start + 1 - total
            low = max(0, end - size)
            a, b = words[low:max(end, 0)][::-1], words[low + lag:max(end, 0) + lag][::-1]
        differ = np.flatnonzero(a != b)
        if len(differ):
            return total + int(differ[0])
        total += len(a)
        if len(a) < size:
            return total
        size *= 2


def _seeds(words: np.ndarray, copies: int, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each band of periods, the lags and places at which a guaranteed overlap comes back."""
    names, width, period = words, 1, 1
    while True:
        # What every run of this period or a longer one overlaps; least where both limits on the length meet.
        overlap = min(max(least - q, (copies - 1) * q)
                      for q in (max(period, least // copies), max(period, least // copies + 1)))
        if len(words) < overlap + period:
            return
        while 2 * width <= overlap:
            names = _pair_names(names[:len(names) - width], names[width:])
            width *= 2
        grams = names[:len(words) - overlap + 1]
        if overlap > width:
            grams = _pair_names(grams, names[overlap - width:])
        order = np.argsort(grams, kind="stable")
        again = np.flatnonzero(grams[order[1:]] == grams[order[:-1]])
        if not len(again):
            return
        at, lag = order[again], order[again + 1] - order[again]
        band = (lag >= period) & (lag < 2 * period)
        yield lag[band], at[band]
        period *= 2


def find_runs(words: np.ndarray, copies: int = 4, least: int = 6) -> list[tuple[int, int, int]]:
    """All maximal runs in a sequence of word numbers: ``(start, length, period)``, by start and period.

    A run has its smallest period, at least ``copies`` (three or more) times that
    many words and at least ``least`` words.
    """
    runs = []
    for lags, places in _seeds(words, copies, least):
        by_lag = np.lexsort((places, lags))
        lags, places = lags[by_lag], places[by_lag]
        edges = np.flatnonzero(np.diff(lags, prepend=-1, append=-1))
        covered: dict[int, int] = defaultdict(int)
        for first, last in zip(edges[:-1].tolist(), edges[1:].tolist()):
            lag = int(lags[first])
            while first < last:
                place = int(places[first])
                start = place - _matching(words, place - 1, lag, -1) if place else 0
                covered[lag] = place + _matching(words, place, lag, 1)
                length = covered[lag] - start + lag
                if length >= max(least, copies * lag):
                    runs.append((start, length, lag))
                first += int(np.searchsorted(places[first:last], covered[lag]))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse(count: int, runs: list[tuple[int, int, int]]) -> np.ndarray:
    """Which of ``count`` words stay when each run keeps only its first period."""
    change = np.zeros(count + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return np.cumsum(change[:count]) == 0


def periodic_runs(text: Column, copies: int = 4, least: int = 6) -> Column:
    """The periodic runs of a whole text, and the text without their repetitions.

    A struct of ``runs`` (an array of ``start``, ``length`` and ``period`` in words,
    by start and then period) and ``collapsed`` (the words left when every run
    keeps its first period, joined by single spaces).  Words are what ASCII white
    space separates.  Null texts and texts without words have no runs and
    collapse to an empty text.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    @F.arrow_udf("runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")
    def scan(texts: pa.Array) -> pa.Array:
        found, left = [], []
        for text in texts:
            words = (text.as_py() or "").encode().split()
            numbers: dict[bytes, int] = {}
            runs = find_runs(np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words)),
                             copies, least)
            if runs:
                words = [words[i] for i in np.flatnonzero(collapse(len(words), runs)).tolist()]
            found.append([dict(zip(("start", "length", "period"), r)) for r in runs])
            left.append(b" ".join(words).decode())
        return pa.StructArray.from_arrays([pa.array(found, pa.list_(run)), pa.array(left, pa.string())],
                                          ["runs", "collapsed"])

    # Called non-deterministic so that Spark scans a text once for all columns derived from the result.
    return scan.asNondeterministic()(text).alias("periodic")


def strongest_run(runs: Column) -> Column:
    """The run with the most periods, compared exactly; of equals the first.  Null without runs."""
    more = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    return F.aggregate(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(more(run, best), run).otherwise(best))
