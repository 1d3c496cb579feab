import random
import statistics

import pytest
from helpers import rows

from gamepulse.operators.ranks import exact_median, middle_items, rank_desc


def _brute_rank_desc(values):
    return [1 + sum(1 for w in values if w is not None and (v is None or w > v)) if v is not None
            else 1 + sum(1 for w in values if w is not None) for v in values]


def test_exact_median_matches_brute_force(spark):
    rnd = random.Random(7)
    data = []
    for g in range(5):
        n = rnd.choice([1, 2, 3, 10, 501, 2000])
        data += [(g, float(rnd.choice([rnd.randint(0, 50), rnd.random()]))) for _ in range(n)]
    data += [(9, None), (9, 4.0)]
    df = spark.createDataFrame(data, "g int, v double")
    got = {r["g"]: r["median"] for r in rows(exact_median(df, ["g"], "v"))}
    for g in {d[0] for d in data}:
        vals = [v for k, v in data if k == g and v is not None]
        assert got[g] == pytest.approx(statistics.median(vals)), g


def test_whole_table_median_and_lower_middle_item(spark):
    df = spark.createDataFrame([(5.0, 2), (1.0, 9), (5.0, 1), (3.0, 4)], "v double, id int")
    (m,) = rows(exact_median(df, [], "v"))
    assert m["median"] == 4.0
    (mid,) = rows(middle_items(df, [], "v", ["id"]))
    assert (mid["n"], mid["lower"]["v"], mid["lower"]["id"], mid["upper"]["id"]) == (4, 3.0, 4, 1)


def test_rank_matches_window_rank(spark):
    rnd = random.Random(3)
    data = [(rnd.choice(["a", "b", None]), rnd.choice([None, float(rnd.randint(0, 30))])) for _ in range(3000)]
    df = spark.createDataFrame([(i, *d) for i, d in enumerate(data)], "i int, tier string, t double")
    got = rows(rank_desc(df, ["tier"], "t", "r"), "i")
    assert len(got) == len(data)
    for tier in ("a", "b", None):
        part = [r for r in got if r["tier"] == tier]
        assert [r["r"] for r in part] == _brute_rank_desc([r["t"] for r in part])


def test_median_of_equal_values_and_of_the_null_group(spark):
    df = spark.range(200_000).selectExpr("if(id % 2 = 0, 'x', null) g", "if(id < 199000, 0.0D, 1.0D) v")
    assert {r["g"]: r["median"] for r in rows(exact_median(df, ["g"], "v"))} == {"x": 0.0, None: 0.0}
