"""Toxicity scores from a classifier that is indifferent to who is mentioned.

A logistic model over the distinct words and word stems of a text. Besides its errors on labelled texts, training
punishes every change of the score when an identity term in a text is swapped for its counterpart, so
neutral mentions of a group don't read as insults. An absolute-value penalty leaves weights only to
words that matter, which keeps very long texts from adding up noise.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.llm.common import chunks, word_hashes

#: Identity terms; within a line, each is swapped for the next one, the last for the first.
IDENTITY_TERMS = """
women men
woman man
girls boys
female male
gay lesbian straight
transgender cisgender
muslim christian jewish hindu buddhist atheist
muslims christians jews hindus buddhists atheists
black white asian latino
immigrants citizens
immigrant citizen
disabled able
frauen männer
frau mann
muslime christen juden
femmes hommes
femme homme
musulmans chrétiens juifs
mujeres hombres
mujer hombre
musulmanes cristianos judíos
"""
NAMED = set(IDENTITY_TERMS.split())
LETTERS = re.compile(r"[^\W\d_]+")
#: Besides whole words, their first letters count, so that inflected forms of a word share a weight.
STEMS = (4, 5, 6)
#: Words in fewer sampled texts are not learned.
LEAST_TEXTS = 4


def features(text: str) -> str:
    """The text's distinct lower-case words and stems; a stem ends in a dash.

    Identity terms have no stems, which would carry a weight that swapping the terms can't reach.
    """
    words = set(LETTERS.findall(text.lower()))
    inflected = words - NAMED
    return " ".join(words.union(*[{word[:size] + "-" for word in inflected if len(word) > size} for size in STEMS]))


def distinct_words(texts: list[str]) -> list[np.ndarray]:
    """Hashes of the distinct words and stems of each text."""
    found: list[np.ndarray] = [np.empty(0, np.uint64)] * len(texts)
    for group in chunks(texts):
        hashes, sizes = word_hashes([features(texts[at]) for at in group])
        for at, own in zip(group, np.split(hashes, np.cumsum(sizes)[:-1]), strict=True):
            found[at] = np.unique(own)
    return found


def swaps(terms: str = IDENTITY_TERMS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the identity terms, ascending, and of their counterparts."""
    pairs = [(term, line[(at + 1) % len(line)]) for line in map(str.split, terms.strip().split("\n"))
             for at, term in enumerate(line)]
    of, to = (word_hashes([word for word in side])[0] for side in zip(*pairs, strict=True))
    order = np.argsort(of)
    return of[order], to[order]


class Classifier:
    """Weights of word hashes, ascending, and the score of a text without any of them."""

    def __init__(self, words: np.ndarray, weights: np.ndarray, bias: float):
        self.words, self.weights, self.bias = words, weights, bias

    def scores(self, texts: list[str]) -> np.ndarray:
        found = distinct_words(texts)
        words = np.concatenate([np.empty(0, np.uint64), *found])
        total = np.full(len(texts), self.bias)
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
            values = np.where(self.words[at] == words, self.weights[at], 0.0)
            total += np.bincount(np.repeat(np.arange(len(texts)), list(map(len, found))), values, len(texts))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit(texts: list[np.ndarray], toxic: np.ndarray, indifference: float = 1.0, sparsity: float = 1e-3,
        rounds: int = 400) -> Classifier:
    """Fit the classifier by accelerated proximal gradient steps.

    ``texts`` holds the distinct word hashes of each text. Both classes weigh the same. Without texts of
    both classes, every score is the share of toxic ones (0.5 without any).
    """
    toxic = np.asarray(toxic, float)
    if not 0 < toxic.sum() < len(toxic):
        share = float(np.clip(toxic.mean(), 1e-6, 1 - 1e-6)) if len(toxic) else 0.5
        return Classifier(np.empty(0, np.uint64), np.empty(0), np.log(share / (1 - share)))
    words, of_word = np.unique(np.concatenate(texts), return_inverse=True)
    often = np.bincount(of_word) >= LEAST_TEXTS
    row = np.repeat(np.arange(len(texts)), list(map(len, texts)))

    # Differences between each text and itself with all identity terms swapped: +1 and -1 per word.
    terms, counterparts = swaps()
    at = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
    is_term = terms[at] == words
    often |= is_term  # a term's weight must be there to be held down
    place = np.cumsum(often) - 1
    there = np.minimum(np.searchsorted(words, counterparts[at]), len(words) - 1)
    known = words[there] == counterparts[at]
    named = is_term[of_word]
    also = named & (known & often[there])[of_word]
    swap_row = np.concatenate([row[named], row[also]])
    swap_word = place[np.concatenate([of_word[named], there[of_word[also]]])]
    swap_sign = np.concatenate([np.ones(named.sum()), -np.ones(also.sum())])

    row, column = row[often[of_word]], place[of_word[often[of_word]]]
    words = words[often]
    share = np.where(toxic > 0, 0.5 / toxic.sum(), 0.5 / (1 - toxic).sum())
    weights = momentum = np.zeros(len(words))
    bias = bias_momentum = 0.0
    speed = 1.0
    # No step may overshoot: the curvature is at most that of the largest texts.
    size = np.bincount(row, minlength=len(texts)) + 1.0
    step = 1 / (0.25 * np.max(np.bincount(column, (share * size)[row], len(words)).max(initial=1e-9))
                + indifference * (2 * np.bincount(swap_row, minlength=1).max() if len(swap_row) else 0))
    for _ in range(rounds):
        raw = np.bincount(row, momentum[column], len(texts)) + bias_momentum
        error = share * (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - toxic)
        change = np.bincount(swap_row, swap_sign * momentum[swap_word], len(texts)) * share
        slope = np.bincount(column, error[row], len(words)) + indifference * np.bincount(
            swap_word, swap_sign * change[swap_row], len(words))
        now = momentum - step * slope
        now = np.sign(now) * np.maximum(np.abs(now) - step * sparsity, 0)
        bias_now = bias_momentum - step * error.sum()
        faster = (1 + (1 + 4 * speed ** 2) ** 0.5) / 2
        momentum = now + (speed - 1) / faster * (now - weights)
        bias_momentum = bias_now + (speed - 1) / faster * (bias_now - bias)
        weights, bias, speed = now, bias_now, faster
    used = weights != 0
    return Classifier(words[used], weights[used], float(bias))


def learn(docs: DataFrame, labels: DataFrame, per_class: int = 2_500) -> Classifier:
    """A classifier from (doc_id, toxic) labels and the documents' texts.

    It is fitted on at most ``per_class`` toxic and as many other texts, those with the least hash of
    doc_id. Labels without a text, and null labels, teach nothing.
    """
    by_hash = [F.xxhash64("doc_id", F.lit(3)), F.col("doc_id")]
    known = labels.select("doc_id", "toxic")
    sample = known.filter("toxic = 1").orderBy(*by_hash).limit(per_class).unionByName(
        known.filter("toxic = 0").orderBy(*by_hash).limit(per_class))
    # At most 2 * per_class rows of two numbers: small enough to send everywhere.
    words = F.arrow_udf(lambda texts: pa.array([own.view(np.int64) for own in distinct_words(texts.to_pylist())],
                                               pa.list_(pa.int64())), "array<bigint>")
    rows = (docs.select("doc_id", "text").filter("text is not null").join(F.broadcast(sample), "doc_id")
            .select("doc_id", words("text").alias("words"), "toxic").toArrow().sort_by("doc_id"))
    flat = rows["words"].combine_chunks()
    texts = np.split(flat.flatten().to_numpy().view(np.uint64), np.cumsum(flat.value_lengths().to_numpy())[:-1]) if (
        rows.num_rows) else []
    return fit(texts, rows["toxic"].to_numpy())


def scorer(spark: SparkSession, classifier: Classifier):
    """A function from a text column to the probability that the text is toxic; missing ones are empty."""
    shared = spark.sparkContext.broadcast(classifier)
    return F.arrow_udf(lambda texts: pa.array(shared.value.scores([text or "" for text in texts.to_pylist()])), "double")
