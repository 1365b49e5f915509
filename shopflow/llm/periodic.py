"""Periodic runs of words, such as a phrase or a passage repeated over and over.

Found by seed and extend. If a run has the period q and repeats at least three times,
its words agree with those q places on over a stretch of two periods or more. So for
lags in the range from k/2 to k, each run holds a k-gram of words that recurs exactly
q places on, and no sooner, as a nearer copy would make the period shorter. The k-grams
of 16, 32, 64 ... words are indexed, each occurrence is paired with the next one in its
document, and every pair is a seed on the diagonal of its lag. A seed is extended word
by word both ways, unless an earlier one on the same diagonal has reached beyond it.

The documents of a batch are searched as one long array, with a word of its own between
any two, which no k-gram that recurs can hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.common import Numbers, beside

LEAST_WORDS = 24
LEAST_REPEATS = 3  # fewer would not give every lag its own k-gram
BATCH_CHARS = 1 << 20  # searched at once, or one longer text


def _mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit integers."""
    x = x + np.uint64(0x9E3779B97F4A7C15)  # so that 0 does not stay 0
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    return (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def _agree(words: np.ndarray, at: int, lag: int, step: int) -> int:
    """How many words in a row, from ``at`` on in the direction of ``step``, equal
    those ``lag`` places on."""
    found, size = 0, 64
    while True:
        if step > 0:
            here = words[at + found : min(at + found + size, len(words) - lag)]
            there = words[at + found + lag : at + found + lag + len(here)]
        else:
            end = at - found + 1
            here = words[max(end - size, 0) : end][::-1]
            there = words[max(end - size, 0) + lag : end + lag][::-1]
        differ = np.flatnonzero(here != there)
        if len(differ):
            return found + int(differ[0])
        found += len(here)
        if len(here) < size:
            return found
        size *= 2


def _seeds(words: np.ndarray, document: np.ndarray, least_words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(place, lag) arrays, by place: k-grams and how far on they recur, for growing k."""
    shortest = least_words - least_words // LEAST_REPEATS  # what any run agrees with itself in, at least
    grams = _mixed(words.astype(np.uint64) + (document.astype(np.uint64) << np.uint64(40)))
    size, least_lag, alive = 1, 1, np.arange(len(words))
    while len(alive):
        if 2 * size > shortest:
            order = alive[np.argsort(grams[alive], kind="stable")]
            same = grams[order[1:]] == grams[order[:-1]]
            place, lag = order[:-1][same], np.diff(order)[same]
            wanted = np.flatnonzero((lag >= least_lag) & (lag <= size))
            wanted = wanted[np.argsort(place[wanted])]
            yield place[wanted], lag[wanted]
            # A longer k-gram can recur only where this one does.
            alive, least_lag = np.sort(order[np.append(same, False) | np.append(False, same)]), size + 1
        if len(grams) <= size:
            return
        grams, size = _mixed(grams[:-size]) + grams[size:], 2 * size
        alive = alive[alive < len(grams)]


def periodic_runs(words: np.ndarray, document: np.ndarray, least_words: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """(start, length, period) of each run in ``words``, numbers of words that belong to
    the ascending numbers in ``document``; no word before or behind a document's own may
    equal one of them (put a number of its own between two documents).

    A run is a stretch with the least period q, of at least ``least_words`` words and
    three periods, that can't be extended with that period.
    """
    runs = []
    for places, lags in _seeds(words, document, least_words):
        reached: dict[int, int] = {}
        for place, lag in zip(places.tolist(), lags.tolist(), strict=True):
            if place < reached.get(lag, 0):
                continue
            start = place - _agree(words, place - 1, lag, -1)
            reached[lag] = place + _agree(words, place, lag, 1)
            length = reached[lag] - start + lag
            if length >= max(least_words, LEAST_REPEATS * lag):
                runs.append((start, length, lag))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _search(texts: list[str], least_words: int) -> pd.DataFrame:
    """The runs of each text, and its words without the repeats."""
    numbers = Numbers()
    words = [text.encode("utf-8", "replace").split() for text in texts]  # bytes split at ASCII white space only
    lengths = np.array([len(text) for text in words])
    array = np.fromiter(map(numbers.__getitem__, chain.from_iterable(words)), np.int64)
    array = np.insert(array, np.cumsum(lengths), len(numbers) + np.arange(len(texts)))
    lengths += 1
    starts = np.cumsum(lengths) - lengths
    found: list[list[dict[str, int]]] = [[] for _ in texts]
    for start, length, period in periodic_runs(array, np.repeat(np.arange(len(texts)), lengths), least_words):
        i = int(np.searchsorted(starts, start, side="right")) - 1
        found[i].append({"start": start - int(starts[i]), "length": length, "period": period})
    for i, runs in enumerate(found):
        if runs:
            keep = np.ones(len(words[i]), bool)
            for run in runs:
                keep[run["start"] + run["period"] : run["start"] + run["length"]] = False
            words[i] = [words[i][j] for j in np.flatnonzero(keep)]
    return pd.DataFrame({"runs": found, "collapsed": [b" ".join(text).decode() for text in words]})


def with_runs(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with the periodic runs of their texts.

    Words are what white space (space, tab to carriage return) parts. Adds runs,
    array<struct<start, length, period>> in words, numbered from 0, by start, then
    period; and collapsed, the text with one copy of what each run repeats, its words
    joined by single spaces. Null, empty and blank texts have no runs and an empty
    collapsed text. Columns that have these two names already are replaced.
    """

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.fillna("")
            for _, part in batch.groupby(batch.str.len().cumsum() // BATCH_CHARS):
                yield _search(part.tolist(), least_words)

    found = F.pandas_udf(run, "runs array<struct<start: long, length: long, period: long>>, collapsed string")
    return beside(docs, found("text"), "runs", "collapsed")


def run_summary(docs: DataFrame) -> DataFrame:
    """One row per document: n_runs, the run that repeats most often (start, length,
    period and exponent_milli, a thousand times length / period; of equal ones the
    first, then the shortest period; nulls if there is none), and SHA-256 checksums of
    all runs (a line ``start,length,period`` each) and of the collapsed text."""
    more = "a.length * b.period > b.length * a.period"
    # The runs are in order, and of equal ones the first is wanted.
    most = f"aggregate(runs, runs[0], (b, a) -> IF({more}, a, b))"
    lines = "array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')"
    found = with_runs(docs.select("doc_id", "text")).selectExpr("doc_id", "runs", "collapsed", f"IF(size(runs) > 0, {most}, NULL) AS run")
    return found.selectExpr(
        "doc_id",
        "CAST(size(runs) AS BIGINT) AS n_runs",
        "run.start",
        "run.length",
        "run.period",
        "1000 * run.length DIV run.period AS exponent_milli",
        f"sha2({lines}, 256) AS runs_sha256",
        "sha2(collapsed, 256) AS collapsed_sha256",
    )
