"""Periodic runs against trying every period at every place."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from shopflow.llm.periodic import periodic_runs, run_summary, with_runs


def has_period(words, period) -> bool:
    return all(a == b for a, b in zip(words, words[period:], strict=False))


def runs_by_trying(words, least=24):
    found = []
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            run = words[start : end + period]
            if len(run) >= max(least, 3 * period) and not any(has_period(run, p) for p in range(1, period)):
                found.append((start, len(run), period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def made_up_words(pick: random.Random) -> list[int]:
    """Loops of all kinds between other words, some with loops inside."""
    words: list[int] = []
    size = pick.randint(0, 350)
    while len(words) < size:
        kinds = pick.choice([1, 2, 3, 50])
        phrase = [pick.randrange(kinds) for _ in range(pick.choice([1, 2, 3, 5, 8, 9, 15, 16, 17, 18, 30, 33, 40]))]
        phrase = phrase * 2 + [7] if pick.random() < 0.3 else phrase
        words += (phrase * 7)[: int(len(phrase) * pick.uniform(0.5, 6))]
        words += [pick.randrange(50) for _ in range(pick.randint(0, 9))]
    return words


def test_runs_equal_trying_all_periods():
    pick, total = random.Random(3), 0
    for _ in range(400):
        words = made_up_words(pick)
        expected = runs_by_trying(words)
        total += len(expected)
        assert periodic_runs(np.array([*words, 99], np.int64), np.zeros(len(words) + 1, np.int64)) == expected
    assert total > 400


def test_many_documents_at_once(spark):
    pick = random.Random(4)
    texts = [" ".join(f"w{w}" for w in made_up_words(pick)) for _ in range(60)]
    rows = [(i, text, "kept", "replaced", 1) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, found string, runs string, row int").repartition(3)
    found = with_runs(docs).collect()
    assert len(found) == len(texts)
    for row in found:
        words = texts[row["doc_id"]].split()
        runs = runs_by_trying(words)
        assert [tuple(run) for run in row["runs"]] == runs
        repeats = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in repeats)
        assert (row["found"], row["row"], row["text"]) == ("kept", 1, texts[row["doc_id"]])


def test_summary_of_loops_and_odd_texts(spark):
    texts = [None, "", " \n ", "ha " * 30, "one word " * 23, "a b " * 12 + "x " + "c d " * 12, "go " * 100_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in run_summary(docs).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for i in (0, 1, 2):
        assert tuple(found[i])[1:] == (0, None, None, None, None, sha(""), sha(""))
    assert tuple(found[3])[1:] == (1, 0, 30, 1, 30_000, sha("0,30,1\n"), sha("ha"))
    assert found[4]["n_runs"] == 0  # 23 words: a no-break space parts none
    assert tuple(found[5])[1:5] == (2, 0, 24, 2)
    assert found[5]["collapsed_sha256"] == sha("a b x c d")
    assert (found[6]["length"], found[6]["exponent_milli"]) == (100_000, 100_000_000)
    assert run_summary(docs.limit(0)).count() == 0
