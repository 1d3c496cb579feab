"""Fingerprints of games' months against a comparison of all rows."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gamepulse.plans import part_fingerprints as parts
from gamepulse.plans import refresh
from gamepulse.session import new_work_folder


def parts_with_rows(table):
    """Each part's rows and how often each occurs, as plain values."""
    found = {}
    for row in table.withColumn("_month", parts.month_of(table)).collect():
        values = row.asDict()
        part = values["steam_app_id"], values.pop("_month")
        found.setdefault(part, Counter())[repr([round(v, 6) if isinstance(v, float) else v for v in values.values()])] += 1
    return found


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_located_changes_equal_a_comparison_of_all_rows(spark, data_dir, scale):
    folder = new_work_folder(spark, "changes")
    before, after, _ = refresh.refreshed_builds(spark, f"{data_dir}/{scale}", folder, f"{folder}/build_results")
    old, new = parts.stored_fingerprints(before), parts.stored_fingerprints(after)
    found = {tuple(row)[:3]: tuple(row)[3:] for row in parts.changed_parts(old, new).collect()}
    expected = {}
    for name in refresh.REFRESHED_TABLES:
        if "steam_app_id" in getattr(after, name).columns:
            was, now = parts_with_rows(getattr(before, name)), parts_with_rows(getattr(after, name))
            expected |= {(name, *part): (sum(was.get(part, Counter()).values()), sum(now.get(part, Counter()).values()))
                         for part in was.keys() | now.keys() if was.get(part) != now.get(part)}
    assert found == expected and found
    assert parts.changed_parts(new, new).isEmpty()
    assert {tuple(row)[:3]: tuple(row)[:2:-1] for row in parts.changed_parts(new, old).collect()} == found


def test_only_touched_parts_are_hashed_again(spark):
    columns = "steam_app_id long, at timestamp, value double"
    may, june = dt.datetime(2026, 5, 3), dt.datetime(2026, 6, 3)
    old = spark.createDataFrame([(1, may, 1.0), (1, june, 2.0), (None, None, 3.0), (None, None, 3.0)], columns)
    new = old.withColumn("value", F.col("value") + 1)
    stored = parts.part_fingerprints(old)
    touched = spark.createDataFrame([(1, dt.date(2026, 6, 1)), (None, None)], "steam_app_id long, month date")
    was, now, full = ({(row["steam_app_id"], row["month"]): (row["rows"], row["fingerprint"]) for row in table.collect()}
                      for table in (stored, parts.renewed_fingerprints(stored, new, touched), parts.part_fingerprints(new)))
    kept = 1, dt.date(2026, 5, 1)
    assert now == full | {kept: was[kept]} and full[kept] != was[kept]
    assert now[None, None][0] == 2
