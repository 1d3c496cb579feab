import datetime as dt

import pytest
from helpers import D, T, rows
from pyspark.sql import functions as F

from gamepulse.plans import quality, serving
from gamepulse.plans.quality import FingerprintSpec, Rule


def test_each_check_kind_finds_a_planted_defect(spark):
    # Made-up tables with one defect of each kind.
    child = spark.createDataFrame([(1, "a", 5, "k1"), (1, "b", 150, "k9"), (None, None, None, None)],
                                  "id long, status string, pct int, parent_key string")
    parent = spark.createDataFrame([("k1",)], "key string")
    tables = {"child": child, "parent": parent}
    rules = [
        Rule("nn", "child", "not_null", ("status",)),
        Rule("uq", "child", "unique", ("id",)),
        Rule("av", "child", "accepted_values", ("status",), ["a"]),
        Rule("rg", "child", "range", ("pct",), (0, 100), "warn"),
        Rule("rel", "child", "relationship", ("parent_key",), ("parent", ("key",))),
        Rule("pred", "child", "predicate", (), F.col("pct") < 100),
        Rule("ok", "child", "range", ("pct",), (0, None)),
    ]
    out = {r["rule_id"]: (r["failures"], r["status"]) for r in rows(quality.run_checks(tables, rules))}
    assert out == {"nn": (1, "error"), "uq": (1, "error"), "av": (1, "error"), "rg": (1, "warn"),
                   "rel": (1, "error"), "pred": (2, "error"), "ok": (0, "pass")}


def test_fingerprint_laws(spark):
    base = [(1, "x", 1.0000001), (2, None, 2.0), (3, "z", None)]
    spec = [FingerprintSpec("t")]

    def fp(data):
        df = spark.createDataFrame(data, "steam_app_id long, a string, b double")
        return rows(quality.table_fingerprint({"t": df}, spec))[0]

    first = fp(base)
    assert fp(list(reversed(base))) == first
    assert fp(base + [base[0]])["fingerprint"] != first["fingerprint"]
    assert fp([(1, "x", 1.0000001), (2, "2.0", None), (3, "z", None)])["fingerprint"] != first["fingerprint"]
    empty = rows(quality.table_fingerprint({"t": spark.createDataFrame([], "steam_app_id long")}, spec))[0]
    assert (empty["rows"], empty["fingerprint"]) == (0, "0")


def test_duplicate_audit_counts_conflicts(spark):
    from gamepulse.sources import schemas
    live = spark.createDataFrame([(1, "A", 5, T(2025, 1, 1), "f1"), (1, "A", 5, T(2025, 1, 1), "f2"),
                                  (2, "B", 5, T(2025, 1, 1), "f1")], schemas.LIVE_READINGS)
    back = spark.createDataFrame([("2", T(2025, 1, 1), 6.0, "5min", T(2025, 1, 2), "b")], schemas.BACKFILL_READINGS)
    empty = {n: spark.createDataFrame([], schemas.RAW_TABLES[n]) for n in
             ["price_history", "user_reviews", "monthly_scrape", "app_details"]}
    out = {r["audit"]: r for r in rows(quality.duplicate_audit(live, back, empty["price_history"],
                                                               empty["user_reviews"], empty["monthly_scrape"],
                                                               empty["app_details"]))}
    r = out["readings"]
    assert (r["rows"], r["distinct_keys"], r["repeated_keys"], r["conflicting_keys"]) == (4, 2, 2, 1)


LOG = ("log_id string, logged_at timestamp, logged_date_utc date, source string, stage string, component string, "
       "steam_app_id long, status string, is_success boolean, is_failure boolean, http_status int, "
       "error_message string, rows_affected int")
STAGES = ("run_id string, flow_name string, stage string, component string, status string, started_at timestamp, "
          "finished_at timestamp, duration_s long, records_in int, records_out int, error_message string")
NODES = ("invocation_id string, unique_id string, run_id string, resource_type string, status string, "
         "execution_time_s double, rows_affected int, failures int, message string, generated_at timestamp, "
         "is_error boolean")


def _log_row(i, at, ok, component="hourly_player_counts", app=1):
    return (f"l{i}", at, at.date(), "steam", "raw", component, app, "success" if ok else "failed", ok, not ok,
            200, None if ok else "boom", 1)


def test_known_events_use_list_order_and_wildcards(spark):
    cols = "steam_app_id long, activity_date date, direction string, is_market_wide boolean, is_anomaly boolean"
    market = spark.createDataFrame([(1, D(2022, 1, 10), "spike", False, True), (2, D(2022, 1, 10), "drop", False, True),
                                    (3, D(2022, 3, 1), "spike", False, True)], cols)
    events = [(None, D(2022, 1, 13), "sale"), (1, D(2022, 1, 9), "update")]
    out = {r["steam_app_id"]: r["event_label"] for r in rows(serving.label_known_events(market, events))}
    assert out == {1: "sale", 2: "sale", 3: ""}


def test_health_rule_accepts_a_game_without_months_in_the_window(spark):
    rule = next(rule for rule in quality.default_rules() if rule.rule_id == "health_ladder")
    table = spark.createDataFrame([(1, "insufficient_history", None, None, None), (2, "insufficient_history", None, None, 10)],
                                  "steam_app_id long, health_class string, trend_monthly double, r2 double, months_in_window int")
    assert [row["steam_app_id"] for row in quality.violations({rule.table: table}, rule).collect()] == [2]
