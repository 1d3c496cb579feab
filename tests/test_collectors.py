import json

from helpers import T, rows

from gamepulse.plans import staging
from gamepulse.sources import collectors


def test_backfill_csv_cleaning(spark):
    # Made-up export lines of two files with different header layouts.
    lines = spark.createDataFrame([
        ("/x/7.csv", "time", "playercount"), ("/x/7.csv", "2017-12-14 01:05", "0"),
        ("/x/7.csv", "2017-12-14 01:05", "4"), ("/x/7.csv", "2017-12-14 01:10", "0"),
        ("/x/7.csv", "bad", "3"), ("/x/8.csv", " PlayerCount", "Time "), ("/x/8.csv", "12", "2020-01-01 00:05"),
    ], "source_file string, c0 string, c1 string")
    out = rows(collectors.clean_backfill(lines), "steam_app_id", "recorded_at", "player_count")
    assert [(r["steam_app_id"], r["recorded_at"], r["player_count"]) for r in out] == [
        ("7", T(2017, 12, 14, 1, 5), 4.0), ("7", T(2017, 12, 14, 1, 10), 0.0), ("8", T(2020, 1, 1, 0, 5), 12.0)]


def test_plan_backfill_outcomes(spark):
    active = spark.createDataFrame([(1, True), (2, True), (3, True), (4, False)], "steam_app_id long, is_active boolean")
    landed = spark.createDataFrame([(1,)], "steam_app_id long")
    files = spark.createDataFrame([(1,), (2,), (4,)], "steam_app_id long")
    out = {r["steam_app_id"]: (r["outcome"], r["games_with_outcome"])
           for r in rows(collectors.plan_backfill(active, landed, files))}
    assert out == {1: ("skipped", 1), 2: ("load", 1), 3: ("no_coverage", 1)}


def test_html_pages_fail_alone(spark):
    head = "".join(f"<th>{h}</th>" for h in collectors.MONTHLY_TABLE_HEADERS)
    good = f"<table><tr>{head}</tr><tr><td>May 2026</td><td>1.5</td><td>-</td><td>-</td><td>9</td></tr></table>"
    pages = spark.createDataFrame([
        (1, "t", 200, good), (2, "t", 200, good + good), (3, "t", 403, "x"), (4, "t", 200, "Just a moment..."),
        (5, "t", 404, "gone"), (6, "t", 200, good.replace("Gain", "Gains", 1)),
    ], "steam_app_id long, fetched_at_utc string, http_status int, html string")
    out = {r["steam_app_id"]: r for r in rows(collectors.extract_html_tables(pages))}
    assert (out[1]["page_status"], out[1]["month_label"], out[1]["avg_players"]) == ("success", "May 2026", "1.5")
    assert [out[i]["page_status"] for i in (2, 3, 4, 5, 6)] == ["failed", "blocked", "blocked", "not_found", "failed"]


def test_details_unwrap_and_price_stamping(spark):
    details = spark.createDataFrame([
        (1, "t", 200, json.dumps({"1": {"success": True, "data": {"name": "G"}}})),
        (2, "t", 200, json.dumps({"2": {"success": False}})), (3, "t", 200, json.dumps({"9": {"success": True}})),
    ], "steam_app_id long, fetched_at_utc string, http_status int, body string")
    out = {r["steam_app_id"]: (r["status"], r["record"]) for r in rows(collectors.unwrap_responses(details, "details"))}
    assert out == {1: ("success", '{"name":"G"}'), 2: ("skipped", None), 3: ("skipped", None)}
    body = json.dumps([{"timestamp": "2020-01-01T00:00:00+00:00", "shop": {"id": 61, "name": "S"},
                        "deal": {"cut": 10, "price": {"amount": 9.0, "amountInt": 900, "currency": "EUR"},
                                 "regular": {"amount": 10.0, "amountInt": 1000}}}])
    priced = spark.createDataFrame([(5, "2026-01-01T00:00:00+00:00", 200, "itad-5", body)],
                                   "steam_app_id long, fetched_at_utc string, http_status int, itad_game_id string, "
                                   "body string")
    (p,) = rows(collectors.unwrap_responses(priced, "prices"))
    doc = spark.createDataFrame([("f", p["fetched_at_utc"], 1, p["record"])],
                                "source_file string, fetched_at_utc string, record_count int, records string")
    (event,) = rows(staging.stage_price_events(doc))
    assert (event["steam_app_id"], event["itad_game_id"], event["cut"]) == (5, "itad-5", 10)


def test_review_pages_keep_first_reviews_and_first_summary(spark):
    def page(no, ids, ok=1):
        return (1, "t", no, json.dumps({"success": ok, "query_summary": {"total_reviews": no}, "cursor": str(no),
                                        "reviews": [{"recommendationid": str(i), "author": {"playtime_forever": i}}
                                                    for i in ids]}))
    pages = spark.createDataFrame([page(1, range(0, 3)), page(0, range(3, 6)), page(2, range(6, 9))],
                                  "steam_app_id long, fetched_at string, page_no int, body string")
    (doc,) = rows(collectors.assemble_review_pages(pages, cap=5))
    reviews = json.loads(doc["reviews"])
    assert doc["status"] == "success" and json.loads(doc["query_summary"]) == {"total_reviews": 0}
    assert [r["recommendationid"] for r in reviews] == ["3", "4", "5", "0", "1"]
    assert reviews[0]["playtime_forever"] == 3
    empty = spark.createDataFrame([page(0, [])], "steam_app_id long, fetched_at string, page_no int, body string")
    (failed,) = rows(collectors.assemble_review_pages(empty))
    assert (failed["status"], failed["review_count"], failed["query_summary"]) == ("failed", 0, None)


def test_id_mapping_drops_errors_before_picking_newest(spark):
    snaps = spark.createDataFrame([
        ("2026-01-01T00:00:00+00:00", json.dumps([{"steam_app_id": 1, "itad_game_id": "a", "status": "matched_auto"},
                                                  {"steam_app_id": 2, "itad_game_id": "b", "status": "matched_auto"}])),
        ("2026-02-01T00:00:00+00:00", json.dumps([{"steam_app_id": 1, "itad_game_id": None, "status": "error"}])),
    ], "resolved_at_utc string, mappings string")
    overrides = spark.createDataFrame([(2, "ITAD ", "z", "matched_manual"), (3, "itad", "", "not_found")],
                                      "steam_app_id long, source string, source_game_id string, status string")
    out = {r["steam_app_id"]: (r["source_game_id"], r["status"], r["is_override"])
           for r in rows(staging.stage_id_mapping(snaps, overrides))}
    assert out == {1: ("a", "matched_auto", False), 2: ("z", "matched_manual", True), 3: (None, "not_found", True)}
