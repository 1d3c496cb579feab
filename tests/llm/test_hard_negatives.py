"""Hard negatives against a comparison of all rows. All vectors are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from gamepulse.llm import hard_negatives


def all_rows(rows, positives=5, negatives=10):
    """Each anchor's negatives from the inner products with every row; ids divisible by 5 are anchors."""
    found = set()
    for anchor, label, vector in rows:
        if anchor % 5:
            continue
        near = sorted((-int(np.dot(vector, other)), row, own) for row, own, other in rows if row != anchor)
        for score, positive, _ in [item for item in near if item[2] == label][:positives]:
            window = [item for item in near if item[2] != label and -30 * score <= -100 * item[0] <= -90 * score][:negatives]
            found |= {(anchor, positive, rank, row, -score, -own) for rank, (own, row, _) in enumerate(window, 1)}
    return found


def mined(spark, rows):
    table = spark.createDataFrame(rows, "vec_id long, label int, vector array<double>").withColumn("row", F.lit("clash"))
    return hard_negatives.hard_negatives(table, F.col("vec_id") % 5 == 0)


@pytest.mark.parametrize("blocks", [(10_000, 20_000), (7, 50)])
def test_negatives_match_a_comparison_of_all_rows(spark, monkeypatch, blocks):
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", blocks[0])
    monkeypatch.setattr(hard_negatives, "ROW_BLOCK", blocks[1])
    rnd = np.random.default_rng(6)
    centres = rnd.normal(0, 6, (4, 19))
    # Small whole numbers give many ties; label 3 has fewer rows than an anchor has positives.
    labels = [3 if at in (5, 6, 7) else at % 3 for at in range(160)]
    rows = [(at, label, np.floor(centres[label] + rnd.normal(0, 9, 19)).tolist()) for at, label in enumerate(labels)]
    assert {tuple(map(int, row)) for row in mined(spark, rows).collect()} == all_rows(rows)


def test_index_finds_all_inner_products_above_any_threshold():
    rnd = np.random.default_rng(7)
    vectors = rnd.normal(size=(400, 21)) * rnd.exponential(size=(400, 1))
    index = hard_negatives.SliceIndex(vectors)
    for query in rnd.normal(size=(20, 21)):
        exact = vectors @ query
        for threshold in (-5.0, 0.0, 2.0, np.sort(exact)[-3], 100.0):
            [(found, scores)] = index.at_least(query[None], np.array([threshold]))
            assert set(np.flatnonzero(exact > threshold + 1e-9)) <= set(found) and np.allclose(scores, exact[found])


def test_odd_rows(spark):
    rows = [(0, 1, [2.0, 0.0]), (1, 1, [2.0, 0.0]), (2, 2, [1.0, 5.0]), (2, 2, [1.0, 5.0]), (3, 2, [float("nan"), 1.0]), (4, 2, None),
            (6, None, [1.0, 1.0]), (7, 2, []), (8, 2, [1.0]), (9, 2, [1.0, None]), (11, 2, [float("inf"), 0.0]), (None, 2, [1.0, 1.0]),
            (10, 3, [0.0, 0.0])]
    assert {tuple(row) for row in mined(spark, rows).collect()} == {(0, 1, 1, 2, 4.0, 2.0)}
    assert mined(spark, rows[1:2]).count() == 0 and mined(spark, rows[:1]).count() == 0
    assert mined(spark, rows).limit(0).count() == 0
