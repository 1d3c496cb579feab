"""The signature tree join against a comparison of all pairs. All texts are made up for the tests."""

import random
import re

import pytest
from pyspark.sql import functions as F

from gamepulse.llm import signature_trees


def shingles(text):
    small = re.sub("[A-Z]", lambda found: found.group().lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", small)
    return {tuple(words[at:at + 3]) for at in range(max(len(words) - 2, 1))} if words else set()


def all_pairs(rows):
    """Size of each text's set and the least id that links lead to."""
    sets, least = [shingles(text) for _, text in rows], [number for number, _ in rows]
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                low, high = sorted((least[a], least[b]))
                least = [low if own == high else own for own in least]
    return {(number, len(own), first) for (number, _), own, first in zip(rows, sets, least, strict=True)}


def altered_copies(seed, families, sizes=(1, 2, 3, 9, 11, 12, 14, 30, 60, 200), copies=8):
    rnd, texts = random.Random(seed), []
    for _ in range(families):
        words = [f"w{rnd.randrange(2000)}" for _ in range(rnd.choice(sizes))]
        for _ in range(rnd.randint(1, copies)):
            copy = list(words)
            for _ in range(rnd.randint(0, 1 + len(words) // 40)):
                copy[rnd.randrange(len(copy))] = f"new{rnd.randrange(10 ** 6)}"
            texts.append(" ".join(copy[:rnd.randint(1 + len(copy) * 9 // 10, len(copy) + 1)]))
    return list(enumerate(texts))


def found(spark, rows):
    return {tuple(row) for row in signature_trees.joined_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()}


@pytest.mark.parametrize("block", [2_000, 5])
def test_components_match_all_pairs_also_when_families_exceed_a_tree(spark, monkeypatch, block):
    monkeypatch.setattr(signature_trees, "BLOCK", block)
    rows = altered_copies(1, 60) + [(10_000 + at, text) for at, text in altered_copies(2, 3, (150,), 60)]
    assert found(spark, rows) == all_pairs(rows)


def test_linked_sets_always_share_a_part():
    rows = altered_copies(3, 150, (10, 13, 17, 40, 150, 700))
    sets = signature_trees.shingle_sets([text for _, text in rows])
    parts = [set(own.tolist()) for own in signature_trees.dealt_parts(sets)]
    links = [(a, b) for a in range(len(sets)) for b in range(a) if signature_trees.are_linked(sets[a], sets[b])]
    assert len(links) > 100 and all(parts[a] & parts[b] for a, b in links)


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "One"), (5, "one"), (6, "a b"), (7, "a b"), (7, "a b"), (8, "É b"), (9, "é b"),
            (10, "long " * 50_000), (11, "long long long"), (None, "a b")]
    assert found(spark, rows) == {
        (1, 0, 1), (2, 0, 2), (3, 0, 3), (4, 1, 4), (5, 1, 4), (6, 1, 6), (7, 1, 6), (None, 1, 6), (8, 1, 8), (9, 1, 9),
        (10, 1, 10), (11, 1, 10)}
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"size": F.lit(1), "family": F.lit("x")})
    assert signature_trees.joined_texts(docs).count() == len(rows)
    assert signature_trees.joined_texts(docs.limit(0)).count() == 0
