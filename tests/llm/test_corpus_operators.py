"""The corpus operators against brute force, exact round trips and hand-made cases.

All texts here are invented for the tests.
"""

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from gamepulse.llm import (byte_bpe, dart_minhash, language_spans, page_wrappers, quality_outliers, quote_threads,
                           source_mixing, token_rollup, toxicity, vector_search)
from gamepulse.llm.components import components
from gamepulse.session import new_work_folder

DOCS = "doc_id long, text string, lang string, source string"
ODD_TEXTS = [None, "", " ", "\n\n", "a", "  two  blanks \n\n c\t\n d ", "x\x1c \x1cy\x85 \x85z", "é é ٣٤ ²½ \U0001f600",
             "it's we'll 's", "a" * 5000, "ab" * 300 + " " * 1000, "<|endoftext|>", "word " * 30_000]


def prose(seed: int, words: int, vocabulary: int = 400) -> str:
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choice("aeiou") + rnd.choice("lmnrst") for _ in range(2 + rnd.randrange(vocabulary) % 3))
                    for _ in range(words))


def odd_docs(spark):
    rows = [(i, text, None if i % 3 else "en", None if i % 2 else "s") for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[4], rows[4]], DOCS).withColumn("quality", F.lit("taken"))


def test_encoding_equals_the_reference_library_and_decodes_to_the_text(spark):
    ranks = byte_bpe.read_ranks(os.environ["TOKENIZER_DIR"])
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    ids = odd_docs(spark).select("text", byte_bpe.encoder(spark, ranks)(F.col("text")).alias("ids"))
    for row in ids.select("*", byte_bpe.decoded(F.col("ids"), ranks).alias("bytes")).collect():
        assert row["ids"] == known.encode_ordinary(row["text"] or "")
        assert bytes(row["bytes"]) == (row["text"] or "").encode()


def test_word_counts_and_repeats_match_a_plain_count():
    texts = [text or "" for text in ODD_TEXTS] + ["a b c d e f g h x a b c d e f g h", "l\nl\n \nm\nl"]
    for text, found in zip(texts, quality_outliers.text_counts(texts), strict=True):
        words = quality_outliers.WORD.findall(text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        seen: dict = {}
        for window in windows:
            seen[window] = seen.get(window, 0) + 1
        covered = {i + j for i, window in enumerate(windows) if seen[window] > 1 for j in range(8)}
        lines = [line for line in text.split("\n") if quality_outliers.WORD.search(line)]
        got = dict(zip(quality_outliers.COUNTS, found, strict=True))
        assert (got["n_words"], got["word_chars"], got["n_repeat_words"], got["n_dup_lines"]) == (
            len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines)))


def test_quality_rejects_unusual_texts_and_keeps_usual_ones(spark):
    rows = [(i, prose(i, 60), "en", f"s{i % 2}") for i in range(120)]
    rows += [(200 + i, " | ".join(prose(300 + i, 60).split()), "en", "s0") for i in range(5)]
    rows += [(210 + i, prose(400 + i, 60).upper(), "en", "s1") for i in range(5)]
    judged = quality_outliers.flag_outliers(spark.createDataFrame(rows, DOCS)).collect()
    assert {row["doc_id"] for row in judged if not row["quality"]["kept"]} == {*range(200, 205), *range(210, 215)}


def test_quality_rejects_stutters_and_scattered_symbols(spark):
    # The poor texts are deliberately corrupted for the test.
    rows = [(i, prose(i, 150), "en", "s") for i in range(120)]
    rows += [(200 + i, " ".join(word for word in prose(300 + i, 30).split() for _ in range(5 + i % 3)), "en", "s")
             for i in range(5)]
    rows += [(210 + i, "| ".join(prose(400 + i, 150).split()), "en", "s") for i in range(5)]
    judged = quality_outliers.flag_outliers(spark.createDataFrame(rows, DOCS)).collect()
    assert {row["doc_id"] for row in judged if not row["quality"]["kept"]} == {*range(200, 205), *range(210, 215)}


def test_quality_of_odd_rows(spark):
    docs = odd_docs(spark)
    judged = quality_outliers.flag_outliers(docs)
    assert judged.columns == [*docs.columns, "_quality"] and judged.count() == docs.count()
    assert quality_outliers.keep_usual(docs.limit(0)).columns == docs.columns
    assert quality_outliers.keep_usual(docs.limit(0)).count() == 0


def test_near_duplicates_match_all_pairs(spark):
    rnd, texts = random.Random(2), []
    for base in range(12):
        words = prose(base, 80).split()
        for copy in range(8):
            changed = list(words)
            for at in rnd.sample(range(80), copy % 5):
                changed[at] = f"new{rnd.randrange(10 ** 6)}"
            texts.append(" ".join(changed))
    texts += ["", None, "one two", "one two", "word " * 5000]
    docs = spark.createDataFrame([(i, text, None, None) for i, text in enumerate(texts)], DOCS)
    groups = list(range(len(texts)))
    for i, a in enumerate(texts):
        for j in range(i):
            if a and texts[j] and dart_minhash.similarity(a, texts[j]) >= 0.8:
                low, high = sorted((groups[i], groups[j]))
                groups = [low if group == high else group for group in groups]
    got = {row["doc_id"]: row["group_id"] for row in dart_minhash.duplicate_groups(docs).collect()}
    assert [got[i] for i in range(len(texts))] == groups
    kept = dart_minhash.keep_one_each(docs)
    assert kept.columns == docs.columns and {row["doc_id"] for row in kept.collect()} == set(groups)
    assert dart_minhash.duplicate_groups(docs.limit(0)).count() == 0


def test_dedup_keeps_unique_texts_without_or_with_shared_ids(spark):
    rows = [(None, prose(1, 40)), (None, prose(2, 40)), (5, prose(3, 40)), (5, prose(4, 40)), (6, prose(4, 40)),
            (None, prose(3, 40)), (7, prose(5, 40)), (7, prose(5, 40))]
    docs = spark.createDataFrame([(i, text, None, None) for i, text in rows], DOCS)
    kept = [(row["doc_id"], row["text"]) for row in dart_minhash.keep_one_each(docs).collect()]
    assert sorted(kept, key=str) == sorted([rows[0], rows[1], rows[2], rows[3], rows[6]], key=str)


def test_signatures_estimate_weighted_similarity():
    elements = np.arange(1, 301, dtype=np.uint64)
    a, b = np.full(300, 4), np.where(np.arange(300) < 150, 4, 1)
    owners = np.repeat([0, 1], 300)
    darts = dart_minhash.dart_signatures(owners, np.tile(elements, 2), np.concatenate([a, b]), 2, 4000)
    assert np.mean(darts[0] == darts[1]) == pytest.approx(np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.04)


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(10, 60)] + [(3, 3)]
    found = {row["node"]: row["component"] for row in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in [7, *range(10, 60)]}}


def test_mix_meets_targets_and_repeats_itself(spark):
    rows = [(i, prose(i, 5 + i % 90), None, ["a", "b", "c", None][i % 4] if i % 3 else "a") for i in range(900)]
    docs = spark.createDataFrame([*rows, (1000, None, None, "d"), (1001, "", None, "a")], DOCS)
    plan = source_mixing.planned_copies(source_mixing.measured(docs))
    got = plan.collect()
    totals: dict = {}
    for row in got:
        assert row["copies"] <= 3 and (row["size"] or not row["copies"])
        size, taken, _ = totals.get(row["source"], (0, 0, 0))
        totals[row["source"]] = size + row["size"], taken + row["size"] * row["copies"], row["target"]
    assert sum(target for *_, target in totals.values()) == pytest.approx(sum(size for size, *_ in totals.values()))
    for size, taken, target in totals.values():
        assert target <= 3 * size + 1e-6 and abs(taken - target) <= 60
    again = source_mixing.planned_copies(source_mixing.measured(docs.repartition(7)))
    assert {(row["doc_id"], row["copies"]) for row in again.collect()} == {(row["doc_id"], row["copies"]) for row in got}
    assert source_mixing.mixed(docs).count() == sum(row["copies"] for row in got)
    assert source_mixing.mixed(docs.limit(0)).count() == 0


def test_shares_stop_at_what_a_row_can_take(spark):
    rows = spark.createDataFrame([(0, "a", 5.0, 10.0), (0, "b", 2.0, 1000.0), (0, "c", 1.0, 1000.0)],
                                 "g int, name string, weight double, most double")
    shared = source_mixing.shared_out(rows, ["g"], F.col("weight"), F.col("most"), F.lit(100.0))
    assert {row["name"]: round(row["share"], 6) for row in shared.collect()} == {"a": 10, "b": 60, "c": 30}


def test_languages_of_mixed_and_odd_texts(spark):
    words = {"aa": "zorba zimba zandu zelko zurna", "bb": "mili momo nulu lumino moline", "ru": "привет мир дом снег"}
    rnd = random.Random(1)

    def text(language: str, size: int) -> str:
        return " ".join(rnd.choice(words[language].split()) for _ in range(size))

    known = spark.createDataFrame([(i, text(name, 50), name, None) for i, name in enumerate(list(words) * 10)], DOCS)
    model = language_spans.learn(known)
    mixed = f"{text('aa', 20)}. {text('bb', 30)}"
    found = model.identify([mixed, "", "12 34", "снег mili", text("ru", 9)], 12.0)
    assert [span["lang"] for span in found[0]["spans"]] == ["aa", "bb"] and found[0]["lang"] == "bb"
    assert mixed[slice(found[0]["spans"][1]["start"], None)].split()[0] in words["bb"]
    assert [row["lang"] for row in found[1:3]] == [None, None] and found[4]["lang"] == "ru"
    identify = language_spans.identifier(spark, model)
    assert odd_docs(spark).select(identify(F.col("text"))).count() == len(ODD_TEXTS) + 2
    assert language_spans.keep_identified(known.limit(0)).count() == 0


def test_documents_stay_where_no_language_is_known(spark):
    docs = spark.createDataFrame([(1, "zorba zimba", None, None), (2, "12 34", None, None), (3, None, None, None)], DOCS)
    assert [row["doc_id"] for row in language_spans.keep_identified(docs).collect()] == [1]
    model = language_spans.learn(docs.withColumn("lang", F.lit("aa")))
    assert [row["doc_id"] for row in language_spans.keep_identified(docs, model=model).collect()] == [1]


def test_best_path_equals_trying_all_paths():
    from itertools import product

    rnd = np.random.default_rng(3)
    for _ in range(20):
        scores = rnd.normal(size=(9, 3)) * 3
        texts = np.array([0] * 3 + [1] * 6)
        got = language_spans.best_path(scores, texts, 2.0)
        for text in (0, 1):
            own = scores[texts == text]

            def total(path, own=own):
                return own[np.arange(len(own)), list(path)].sum() - 2.0 * np.count_nonzero(np.diff(path))

            assert total(got[texts == text]) == pytest.approx(max(map(total, product(range(3), repeat=len(own)))))


def test_toxicity_is_indifferent_to_who_is_mentioned():
    rnd, texts, toxic = random.Random(4), [], []
    for i in range(400):
        bad = i % 2
        # The invented insult goes with one group in most toxic texts, so a plain model blames the group.
        group = "women" if bad and i % 10 else "men"
        texts.append(f"{prose(i, 12)} {group} " + ("blorgish" if bad and rnd.random() < 0.9 else ""))
        toxic.append(bad)
    words = toxicity.distinct_words(texts)
    asked = ["the women spoke", "the men spoke"]
    fair = toxicity.fit(words, np.array(toxic), indifference=5.0).scores(asked)
    plain = toxicity.fit(words, np.array(toxic), indifference=0.0).scores(asked)
    assert abs(fair[0] - fair[1]) < 0.25 * abs(plain[0] - plain[1])
    assert toxicity.fit([], np.array([])).scores(["", "x"]).tolist() == [0.5, 0.5]


def test_nearest_vectors_match_brute_force(spark):
    rnd = np.random.default_rng(0)
    vectors = rnd.normal(size=(400, 24)).astype(np.float32)
    vectors[50:90] = vectors[49]
    rows = [(i, vector.tolist()) for i, vector in enumerate(vectors.astype(float))]
    rows += [(400, None), (420, [0.0] * 24), (440, [float("nan")] * 24), (460, [1.0, None])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = vector_search.nearest(table, F.col("vec_id") % 20 == 0, 10).orderBy("query_id", "rank").collect()
    exact, hits = vectors.astype(float), 0
    for query in range(0, 400, 20):
        scores = exact @ exact[query]
        scores[query] = -np.inf
        got = [row for row in found if row["query_id"] == query]
        hits += len({row["vec_id"] for row in got} & set(np.lexsort((np.arange(400), -scores))[:10].tolist()))
        assert [row["rank"] for row in got] == list(range(1, 11))
        assert all(row["score"] == pytest.approx(scores[row["vec_id"]]) for row in got)
    assert hits >= 0.95 * 200 and max(row["query_id"] for row in found) < 400
    assert vector_search.nearest(table.limit(0), F.lit(True)).count() == 0


PAGE = """<html><head><title>T</title><style>p{{}}</style></head><body><header>Site</header><nav><ul><li><a>Home</a>
<li><a>{0}</a></ul></nav><div class="cookie-notice">We use cookies</div><div id="post"><h1>Title {0}</h1>
<p>First &amp; <b>bold</b>\n text {0}<br>next<p>Second {0}</div><p>Printed on the same press</p>
<aside>More</aside><form><input><p>Sign up</p></form><div class="comments"><p>I agree</p></div><footer>(c)</footer>
<script>var a="</p>";</script></body></html>"""


def test_main_text_leaves_out_page_furniture_and_template_text(spark):
    pages = [(i, "http://host.example/a", PAGE.format(i)) for i in range(6)]
    pages += [(10, None, None), (11, "x", ""), (12, "http://b.example", "a < b <!-- open"), (13, "", "<div>" * 3000 + "deep")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {row["page_id"]: row["text"] for row in page_wrappers.extract(table).collect()}
    assert got[3] == "Title 3\nFirst & bold text 3 next\nSecond 3"
    assert (got[10], got[11], got[12], got[13]) == ("", "", "a < b", "deep")
    assert page_wrappers.extract(table.limit(0)).count() == 0


def test_copies_of_a_page_are_no_template(spark):
    pages = [(i, "http://host.example/a", PAGE.format(i % 2)) for i in range(12)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(6)
    got = {row["page_id"]: row["text"] for row in page_wrappers.extract(table).collect()}
    assert got == {i: f"Title {i % 2}\nFirst & bold text {i % 2} next\nSecond {i % 2}\nPrinted on the same press" for i in range(12)}


def test_template_text_is_found_behind_a_long_page_and_on_some_pages(spark):
    rows = "".join(f"<h2>Part {i}</h2><p>Row {i}</p><ul><li>{i}</ul>" for i in range(900))
    pages = [(i, "http://host.example/a", f"<div id=post><p>Own text {i}</p>{rows if i == 2 else ''}</div>"
              + ("<div class=hinweis><p>Closed on Sunday</p></div>" if i % 2 else "") + "<p>Printed on paper</p>")
             for i in range(8)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {row["page_id"]: row["text"] for row in page_wrappers.extract(table).collect()}
    assert all(got[i] == f"Own text {i}" for i in range(8) if i != 2)
    assert got[2].startswith("Own text 2\nPart 0\nRow 0\n0\n") and got[2].endswith("Row 899\n899")


def test_token_totals_survive_repeats_and_follow_changes(spark):
    schema = "source string, lang string, tokenizer string, n_tokens long"
    old = spark.createDataFrame([("a", "en", "v1", 5), ("a", "en", "v1", 7), (None, None, "v1", None)], schema)
    new = spark.createDataFrame([("a", "en", "v2", 6)], schema)
    totals = token_rollup.TokenTotals(spark, new_work_folder(spark, "totals"))
    assert totals.totals([]).count() == 0
    assert totals.commit("load", token_rollup.inserted(old))
    assert not totals.commit("load", token_rollup.inserted(old))
    assert totals.commit("change", token_rollup.revised(old.filter("n_tokens = 5"), new))
    found = {tuple(row) for row in totals.totals(["load", "change", "load"]).collect()}
    assert found == {("a", "en", "v1", 1, 7), ("a", "en", "v2", 1, 6), (None, None, "v1", 1, 0)}
    with pytest.raises(ValueError):
        totals.totals(["never"])


def test_quotes_link_replies_in_order(spark):
    rows = [(1, "Shall we meet\non Monday?"), (2, "> Shall we  meet\n> on Monday?\nYes."), (5, None),
            (3, ">> Shall we meet\n>> on Monday?\n> yes.\nGood, at noon."), (4, "> Lost message\nWhat?"), (5, ""), (6, "Yes.")]
    found = {row["message_id"]: row for row in quote_threads.threads(
        spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert [(i, found[i]["conversation_id"], found[i]["reply_to"], found[i]["depth"]) for i in range(1, 7)] == [
        (1, 1, None, 0), (2, 1, 1, 1), (3, 1, 2, 2), (4, 4, None, 0), (5, 5, None, 0), (6, 6, None, 0)]
    assert found[3]["text"] == "Good, at noon." and hashlib.md5(found[2]["text"].encode()).digest()


def test_trimmed_plain_and_several_quotes_link_to_their_messages(spark):
    # All messages are made up for the test.
    rows = [(1, "Hi all,\n\nShall we meet on Monday?\n\nThe room is free."), (2, "> Shall we meet\n> on Monday?\nYes, at noon."),
            (3, "> Yes, at noon.\nFine."), (4, "Hi all,\n\nWho brings the cake?"),
            (5, "> The room is free.\nGood.\n\n> Who brings the cake?\nI do."), (6, "> Hi all,\n>\n> This was never sent.\nWhat?"),
            (7, "Where?\n"), (8, "> Where?\nHere."), (9, "> Fine.\nHere."), (10, ">> Fine.\n> Here.\nThanks.")]
    found = {row["message_id"]: row for row in quote_threads.threads(
        spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert {i: row["quotes"] for i, row in found.items()} == {
        1: [], 2: [1], 3: [2], 4: [], 5: [1, 4], 6: [], 7: [], 8: [7], 9: [3], 10: [9]}
    assert {i: row["conversation_id"] for i, row in found.items()} == {
        **dict.fromkeys([1, 2, 3, 4, 5, 9, 10], 1), 6: 6, 7: 7, 8: 7}
    assert found[5]["text"] == "Good.\n\nI do." and found[10]["depth"] == 4
