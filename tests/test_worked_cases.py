"""Small cases worked out by hand for the scope list, reviews, sentiment and activity health."""

import json

import pytest
from helpers import T, rows

from gamepulse.plans import scope, serving, staging


def review(ident, **values):
    return {"recommendationid": ident, "voted_up": True, "votes_up": 1, "timestamp_created": 0,
            "timestamp_updated": 86_400, "playtime_at_review": 10, "playtime_forever": 20, **values}


def test_newest_version_of_each_review(spark):
    # Invented review documents: one review in two fetches and twice in one document, one without an id.
    docs = spark.createDataFrame([
        (1, "2025-01-01T00:00:00+00:00", "a", None, json.dumps([review("r", votes_up=9), review(None)])),
        (1, "2025-01-02T00:00:00+00:00", "b", None, json.dumps([review("r", votes_up=2), review("r", votes_up=3)])),
        (2, "2025-01-02T00:00:00+00:00", "c", None, json.dumps([review("r", weighted_vote_score="0.5")])),
        (3, None, "d", None, None),
    ], "steam_app_id bigint, fetched_at string, source_file string, query_summary string, reviews string")
    found = rows(staging.stage_user_reviews(docs), "steam_app_id")
    assert [(r["steam_app_id"], r["votes_up"], r["weighted_vote_score"], r["review_updated_at"]) for r in found] == [
        (1, 3, None, T(1970, 1, 2)), (2, 1, 0.5, T(1970, 1, 2))]


def test_review_totals_come_from_the_newest_fetch(spark):
    totals = [json.dumps({"total_positive": up, "total_negative": 1, "total_reviews": n}) for up, n in
              ((9, 10), (2, 3), (0, 0))]
    docs = spark.createDataFrame([
        (1, "2025-01-01T00:00:00Z", "a", totals[0]), (1, "2025-01-02T00:00:00Z", "b", totals[1]),
        (1, "2025-01-03T00:00:00Z", "c", None), (2, "2025-01-01T00:00:00Z", "d", totals[2]),
    ], "steam_app_id bigint, fetched_at string, source_file string, query_summary string")
    found = rows(staging.stage_review_summary(docs), "steam_app_id")
    assert [(r["total_positive"], r["positive_pct"]) for r in found] == [(2, 66.67), (0, None)]


def test_sentiment_compares_the_outer_playtime_buckets(spark):
    data = [(1, 119, up < 10) for up in range(20)] + [(1, 120, True)] * 19 + [(1, None, up < 12) for up in range(20)]
    data += [(2, 599, True)] * 20
    reviews = spark.createDataFrame(data, "steam_app_id bigint, playtime_at_review int, voted_up boolean")
    found = rows(serving.sentiment_by_playtime(reviews), "steam_app_id", "bucket_order")
    assert [(r["steam_app_id"], r["bucket"], r["reviews"], r["positive"], r["trend"]) for r in found] == [
        (1, "under_2h", 20, 0.5, "more"), (1, "200h_plus", 20, 0.6, "more"), (2, "2_10h", 20, 1.0, "about_as")]


def test_requested_games_must_be_active(spark):
    tracked = spark.createDataFrame([(1, "a ", "\tYes\n", None), (2, "b", "no", None), (3, "c", None, "x")],
                                    "steam_app_id bigint, game_name string, is_active string, release_context string")
    assert [r["is_active"] for r in rows(scope.active_games(tracked), "steam_app_id")] == [True, False, True]
    assert [r["steam_app_id"] for r in rows(scope.active_games(tracked, [3, 1]), "steam_app_id")] == [1, 3]
    for bad in (2, 9):
        with pytest.raises(ValueError, match=str(bad)):
            scope.active_games(tracked, [1, bad])
