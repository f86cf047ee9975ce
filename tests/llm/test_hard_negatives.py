"""Hard negatives against a version that scores every pair."""

import math
import random

from pyspark.sql import functions as F

from tidepool.llm import hard_negatives
from tidepool.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string, id string"


def usable(row):
    return None not in row[:3] and all(x is not None and math.isfinite(x) for x in row[1])


def brute_force(rows, positives=5, negatives=10):
    rows = {r[0]: ([math.floor(256 * x) for x in r[1]], r[2]) for r in rows if usable(r)}
    score = lambda a, b: sum(x * y for x, y in zip(rows[a][0], rows[b][0]))
    found = set()
    for a in (i for i in rows if i % 5 == 0):
        ranked = sorted((-score(a, b), b) for b in rows if b != a)
        for p, positive in [x for x in ranked if rows[x[1]][1] == rows[a][1]][:positives]:
            inside = [x for x in ranked if rows[x[1]][1] != rows[a][1] and -30 * p <= -100 * x[0] <= -90 * p]
            found |= {(a, positive, k, b, -p, -n) for k, (n, b) in enumerate(inside[:negatives], 1)}
    return found


def mined(spark, rows):
    # The columns "rank" and "id" are named like columns of the search.
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    found = mine_hard_negatives(table, F.col("vec_id") % 5 == 0).collect()
    assert len(found) == len(set(found))
    return set(map(tuple, found))


def made_up_rows(count, width, values):
    chance = random.Random(3)
    return [(i, [chance.choice(values) for _ in range(width)], chance.randrange(3)) for i in range(count)]


def test_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 7)
    chance = random.Random(1)
    rows = [(i, [chance.gauss(0, 0.2) for _ in range(8)], chance.randrange(3)) for i in range(300)]
    assert mined(spark, rows) == brute_force(rows) != set()


def test_ties_zeros_and_copies(spark):
    rows = made_up_rows(150, 3, [-0.5, 0.0, 0.25, 0.5])
    assert mined(spark, rows + rows[:40]) == brute_force(rows) != set()


def test_rows_that_take_no_part(spark):
    odd = [(1000, None, 1), (1005, [0.5, None, 0.5], 1), (1010, [0.5, math.nan, 0.5], 1), (1015, [math.inf, 0.5, 0.5], 1), (1020, [0.5] * 3, None), (None, [0.5] * 3, 1)]
    rows = made_up_rows(60, 3, [0.1, 0.3, 0.9]) + odd + [(2000, [0.5], 1), (2005, [], 2)]
    assert mined(spark, rows) == brute_force(rows) != set()


def test_empty_table(spark):
    assert mined(spark, []) == set()


def test_reading_stops_early():
    import numpy as np

    vectors = np.zeros((100_000, 4), np.int64)
    vectors[:, 0] = np.arange(100_000)
    lists = hard_negatives.SortedLists(np.arange(100_000), vectors)
    scored = []
    wanted = np.ones(100_000, bool)
    lists.vectors = type("Counted", (np.ndarray,), {"__getitem__": lambda self, rows: scored.append(len(rows)) or np.ndarray.__getitem__(self, rows)})(
        vectors.shape, np.float64, lists.vectors.tobytes()
    )
    ((ids, scores),) = lists.best(np.array([2, 0, 0, 0]), wanted, [(-np.inf, np.inf)], 3)
    assert ids.tolist() == [99_999, 99_998, 99_997] and scores.tolist() == [199_998, 199_996, 199_994]
    assert sum(scored) < 100
