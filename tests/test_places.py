"""Nearest places against comparing all pairs, and order numbers one character apart."""

from __future__ import annotations

import math
import random

import pytest

from shopflow.operators.audits import mistyped_order_numbers
from shopflow.operators.places import nearest_places
from shopflow.sources.store import new_run_dir


def nearest_by_comparing(queries, places):
    best = {}
    for x, y in queries:
        found = [((x - a) ** 2 + (y - b) ** 2, key) for a, b, key in places if None not in (a, x)]
        if found:
            square, key = min(found)
            best[x, y] = (key, round(math.sqrt(square), 6))
    return best


@pytest.mark.parametrize("kind", ["crowded", "spread", "one", "none", "line"])
def test_nearest_places_equal_comparing_all(spark, kind):
    pick = random.Random(kind)
    far = lambda: (pick.randint(-300_000, 900_000), pick.randint(-5_000, 1_200_000))
    near = lambda: (400_000 + pick.randint(0, 70), 300_000 + pick.randint(0, 70))
    made = {
        "crowded": [near() for _ in range(900)] + [far() for _ in range(5)],
        "spread": [far() for _ in range(300)],
        "one": [far()] * 3,
        "none": [],
        "line": [(i * 10, 0) for i in range(200)],
    }[kind]
    places = [(x, y, f"k{pick.randint(0, 99):02d}") for x, y in made] + [(None, 5, "a")]
    queries = [far() for _ in range(60)] + [near() for _ in range(60)] + made[:3] + [(15, 0), (15, 0), (None, 1)]
    found = nearest_places(
        spark.createDataFrame(queries, "x long, y long"),
        spark.createDataFrame(places, "x long, y long, key string"),
        new_run_dir(spark, "test_places"),
    ).collect()
    assert {(r["x"], r["y"]): (r["key"], round(r["distance"], 6)) for r in found} == nearest_by_comparing(queries, places)
    assert len(found) == len({(r["x"], r["y"]) for r in found})


def test_order_numbers_one_character_apart(spark):
    pick = random.Random(2)
    number = lambda: "".join(pick.choices("01", k=pick.choice([5, 6])))
    rows = lambda n: [(number(), f"2026-10-0{pick.randint(1, 2)}", pick.choice([1, 2, None])) for _ in range(n)]
    stored, new = rows(40), rows(40) + [(None, "2026-10-01", 1), ("", "2026-10-01", 1)]
    known = {n for n, *_ in stored}
    want = {
        (a, b) for a, *x in new for b, *y in stored
        if a and a not in known and x == y and x[1] and len(a) == len(b) and sum(i != j for i, j in zip(a, b, strict=True)) == 1
    }
    frame = lambda data: spark.createDataFrame(data, "order_number string, order_date string, delivery_postcode long")
    found = mistyped_order_numbers(frame(stored), frame(new)).collect()
    assert want and {tuple(r) for r in found} == want and len(found) == len(want)
