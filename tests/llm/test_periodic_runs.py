"""Periodic runs against a search of every period. All texts are made up for the tests."""

import random

from pyspark.sql import functions as F

from gamepulse.llm import periodic_runs
from gamepulse.llm.queries import run_digests


def every_period(words):
    """All runs, found by comparing each word with the one a period later."""
    found = []
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            run = words[start:start + length]
            if length >= max(24, 3 * period) and not any(
                    run[smaller:] == run[:-smaller] for smaller in range(1, period)):
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def repetitive(seed):
    rnd, words = random.Random(seed), ["a"]
    while len(words) < 150:
        if rnd.random() < 0.4:
            words += [rnd.choice("abcdefgh") for _ in range(rnd.randint(1, 10))]
        elif rnd.random() < 0.6:
            period = [rnd.choice("abcd") for _ in range(rnd.randint(1, 12))]
            words += (period * 12)[:rnd.randint(5, 8 * len(period) + 5)]
        else:
            begin = rnd.randrange(len(words))
            words += words[begin:begin + 30] * rnd.randint(1, 4)
    return words


def test_groups_hold_positions_with_the_same_longest_lyndon_word():
    rnd = random.Random(4)
    for _ in range(200):
        word = [rnd.randrange(3) for _ in range(rnd.randint(3, 20))]
        word = [sorted(set(word)).index(letter) for letter in word]
        longest = []
        for at in range(len(word)):
            ends = [end for end in range(at + 1, len(word) + 1)
                    if all(word[at:end] < word[later:end] for later in range(at + 1, end))]
            longest.append(word[at:max(ends)])
        group, length = periodic_runs.lyndon_groups(word)
        assert [length[own] for own in group] == [len(own) for own in longest]
        assert all((group[a] == group[b]) == (longest[a] == longest[b]) for a in range(len(word)) for b in range(a))


def test_runs_match_a_search_of_every_period():
    texts = [repetitive(seed) for seed in range(300)]
    found = periodic_runs.found_runs([" ".join(words) for words in texts])
    assert found == [every_period(words) for words in texts] and sum(map(len, found)) > 300


def test_runs_collapse_to_their_first_period(spark):
    rows = [(1, "x " + "a b\n" * 12 + "y"), (2, "a " * 23), (3, "a\t" * 24), (4, None), (5, ""), (6, " \n"), (6, " \n"),
            (7, "no run here"), (None, "é ü " * 100_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("found", F.lit("clash"))
    found = docs.select("doc_id", periodic_runs.find_runs(F.col("text")).alias("runs")).select("doc_id", "runs.*").collect()
    assert [(row["doc_id"], [tuple(run) for run in row["runs"]], row["collapsed"]) for row in found] == [
        (1, [(1, 24, 2)], "x a b y"), (2, [], " ".join("a" * 23)), (3, [(0, 24, 1)], "a"), (4, [], ""), (5, [], ""), (6, [], ""),
        (6, [], ""), (7, [], "no run here"), (None, [(0, 200_000, 2)], "é ü")]
    assert docs.limit(0).select(periodic_runs.find_runs(F.col("text"))).count() == 0


def test_strongest_run_is_chosen_by_exact_ratio(spark):
    # 24 / 5 is less than 29 / 6, and 48 / 10 equals 24 / 5.
    run = "struct<start:bigint,length:bigint,period:bigint>"
    rows = [(1, [(0, 48, 10), (9, 24, 5)], 0), (2, [(0, 24, 5), (3, 29, 6)], 3), (3, [], None), (4, [(5, 24, 5), (5, 48, 10)], 5)]
    best = spark.createDataFrame(rows, f"id int, runs array<{run}>, start int").select(
        "start", periodic_runs.strongest(F.col("runs")).alias("best")).collect()
    assert all(row["start"] == (row["best"] and row["best"]["start"]) for row in best)
    digests = run_digests(spark.createDataFrame([(1, "a b " * 12), (2, "a")], "doc_id long, text string")).collect()
    assert [(row["n_runs"], row["start"], row["exponent_milli"]) for row in digests] == [(1, 0, 12_000), (0, None, None)]
