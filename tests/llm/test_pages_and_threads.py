"""Pages whose article must stay whole, and conversations that must stay apart. All texts are made up for the tests."""

import pytest

from gamepulse.llm import page_wrappers, quote_threads


@pytest.mark.parametrize(("page", "text"), [
    ('<article><header class="entry-header"><h1>Head</h1></header><p>Body</p></article>', "Head\nBody"),
    ('<article><p>One</p><p class="market-share">Two</p><div class="social-share">Tell</div></article>', "One\nTwo"),
    ("<html><head><title>T</title><meta charset=utf-8><body><article><p>Body</p></article>", "Body"),
    ('<div id="site-header">Menu</div><div class="story"><h1>Head</h1><p>Body</p></div><div class="cookie-notice box">Ok?</div>',
     "Head\nBody"),
])
def test_names_and_missing_tags_take_nothing_from_the_article(page, text):
    assert page_wrappers.main_text(page, set()) == text


def test_versions_of_an_article_keep_what_they_share(spark):
    page = "<article><h1>The bridge</h1><p>It was closed for a whole year.</p><p>It is open again.</p><p>Updated {}</p></article>"
    pages = spark.createDataFrame([(i, "http://a.example/b", page.format(i)) for i in range(4)], "page_id long, url string, html string")
    assert {row["page_id"]: row["text"] for row in page_wrappers.extract(pages).collect()} == {
        i: f"The bridge\nIt was closed for a whole year.\nIt is open again.\nUpdated {i}" for i in range(4)}


def test_a_short_reply_that_many_send_joins_no_conversations(spark):
    rows = [(1, "Is the shop open?"), (2, "> Is the shop open?\nYes."), (3, "Did the train leave?"), (4, "> Did the train leave?\nYes."),
            (5, "> Yes.\nThanks."), (6, ">> Did the train leave?\n> Yes.\nA pity."), (7, "A new thought."),
            (8, "> A pity.\n\n> A new thought.\nTrue."), (9, "> True.\nIndeed.")]
    found = {row["message_id"]: row for row in quote_threads.threads(
        spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert {i: row["conversation_id"] for i, row in found.items()} == {1: 1, 2: 1, 3: 3, 4: 3, 5: 5, 6: 3, 7: 3, 8: 3, 9: 3}
    assert all(found[quoted]["depth"] < row["depth"] for row in found.values() for quoted in row["quotes"])
    assert (found[8]["depth"], found[9]["depth"]) == (3, 4)


def test_quotes_inside_quotes_link_at_every_level(spark):
    # All messages are made up for the test; those that messages 3 and 5 quote directly were never collected.
    rows = [(1, "Who keeps the key?"), (2, "The spare one is lost."), (3, ">> Who keeps the key?\n> Ask Ada.\nAda has it."),
            (4, "A word on the roof."), (5, "> > > > A word on the roof.\n>>> It leaks.\n>> Since when?\n> June.\nI see."),
            (6, ">>> The spare one is lost.\n>>> \n>>> It was red.\n> Ada has it.\nGood.")]
    found = {row["message_id"]: row for row in quote_threads.threads(
        spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert {i: (row["conversation_id"], row["reply_to"], row["quotes"], row["nested"]) for i, row in found.items()} == {
        1: (1, None, [], []), 2: (1, None, [], []), 3: (1, 1, [], [1]), 4: (4, None, [], []), 5: (4, 4, [], [4]),
        6: (1, 3, [3], [2])}


def test_a_long_conversation_with_a_lost_link_keeps_its_order(spark, monkeypatch):
    # Made up: every message quotes the two before it, but what message 20 quotes of message 19 was never sent.
    text = "Point {} of the plan."
    rows = [(i, "".join(f"> {text.format(j)}\n\n" for j in (i - 2, i - 1) if j >= 0 and (i, j) != (20, 19)) + text.format(i))
            for i in range(60)]
    writes, write = [], quote_threads.written
    monkeypatch.setattr(quote_threads, "written", lambda df, name: writes.append(name) or write(df, name))
    depths = {row["message_id"]: row["depth"] for row in quote_threads.threads(
        spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert depths == {i: i if i < 20 else i - 1 for i in range(60)}
    assert len(writes) < 40
