"""Quality rules with robust multivariate outlier detection.

Fixed rules reject texts that are very short or repeat themselves. What is left to judge is unusual
in a combination of ways: symbols between the words, shouting capitals, odd word lengths, repeated
lines, words said several times in a row. Each text becomes a vector of transformed statistics, and each group of texts in one language
from one source gets a minimum-covariance-determinant estimate of what is usual there: the location
and scatter of the tightest majority. A text whose Mahalanobis distance from it is too large goes,
where a short text is allowed the larger chance deviations of its length.

The estimate never needs a group's rows together. One aggregation, combined before the shuffle,
folds all documents into grid cells that carry exact counts, sums and cross products; their number
is bounded by the grid. The search for the tightest majority runs over a group's cells.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamepulse.llm.common import (CAPITAL, SMALL, SYMBOL, WORD, character_classes, chunks, codepoints,
                                  unused_name, window_hashes, word_hashes, written)

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_lines", "n_repeat_words", "n_letters",
          "n_capitals", "n_stutters"]
WINDOW = 8

#: The vector's parts, and the least spread in each that the search for a majority assumes.
TOLERANCE = {"word_length": 0.12, "symbols": 0.05, "capitals": 0.12, "repeats": 0.15, "dup_lines": 0.15,
             "stutters": 0.12}
PARTS = list(TOLERANCE)
PAIRS = list(combinations_with_replacement(range(len(PARTS)), 2))
#: Cells per part: at most LEVELS ** len(PARTS) cells per group.
LEVELS = 12


def repeated_words(hashes: np.ndarray, window: int = WINDOW) -> int:
    """Words inside windows of ``window`` words that occur at least twice."""
    windows = window_hashes(hashes, window)
    order = np.argsort(windows)
    same = np.diff(windows[order]) == 0
    if not same.any():
        return 0
    starts = order[np.append(same, False) | np.insert(same, 0, False)]
    steps = np.zeros(len(hashes) + 1, np.int64)
    steps[starts] += 1
    steps[starts + window] -= 1
    return int(np.count_nonzero(np.cumsum(steps)))


def repeated_lines(text: str) -> tuple[int, int]:
    """Lines with a word that equal an earlier line, and all lines with a word."""
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(lines) - len(set(lines)), len(lines)


def text_counts(texts: list[str]) -> np.ndarray:
    """The values of COUNTS for each text."""
    found = np.zeros((len(texts), len(COUNTS)), np.int64)
    for group in chunks(texts):
        hashes, sizes = word_hashes([texts[at] for at in group])
        for at, own in zip(group, np.split(hashes, np.cumsum(sizes)[:-1]), strict=True):
            text = texts[at]
            classes = np.bincount(character_classes()[codepoints(text)], minlength=5)
            found[at] = (len(own), len(text) - sum(map(text.count, " \t\n\v\f\r")), classes[SYMBOL],
                         *repeated_lines(text), repeated_words(own), classes[SMALL] + classes[CAPITAL],
                         classes[CAPITAL], np.count_nonzero(own[1:] == own[:-1]))
    return found


def count_texts(texts: pa.Array) -> pa.Array:
    counts = text_counts([text or "" for text in texts.to_pylist()])
    return pa.StructArray.from_arrays([pa.array(column) for column in counts.T], COUNTS)


def _share(part: Column, whole: Column) -> Column:
    """The root of a share: steadies its variance, and keeps small shares apart."""
    return F.sqrt(F.least(part / F.greatest(whole, F.lit(1)), F.lit(1.0)))


def _vector(counts: Column) -> list[Column]:
    get = counts.getField
    length = get("word_chars") / F.greatest(get("n_words"), F.lit(1))
    return [F.log(F.greatest(F.least(length, F.lit(50.0)), F.lit(1.0))),
            _share(get("n_symbols"), get("word_chars")), _share(get("n_capitals"), get("n_letters")),
            _share(get("n_repeat_words"), get("n_words")), _share(get("n_dup_lines"), get("n_lines")),
            _share(get("n_stutters"), get("n_words"))]


def _chance(counts: Column) -> list[Column]:
    """The variance that each part of the vector has by chance in a text of this length.

    The root of a share of n things varies by at most 1 / 4n. The lengths of words spread by about half
    their mean. Repeated windows come in pairs at least, so a text has as many chances as pairs fit in it.
    """
    sizes = ["n_words", "word_chars", "n_letters", "n_words", "n_lines", "n_words"]
    together = [1, 1, 1, 2 * WINDOW, 1, 1]
    return [F.lit(0.25 * many) / F.greatest(counts.getField(size), F.lit(1))
            for size, many in zip(sizes, together, strict=True)]


def squared_distances(apart: pa.Array, chance: pa.Array, scatter: pa.Array) -> pa.Array:
    """Squared Mahalanobis distances, with each text's own chance variance added to the scatter."""
    size, known = len(PARTS), np.flatnonzero(scatter.is_valid().to_numpy(False))
    found = np.full(len(apart), np.nan)
    if len(known):
        vectors, own, fitted = (column.take(pa.array(known)).flatten().to_numpy(False).reshape(len(known), -1)
                                for column in (apart, chance, scatter))
        spread = fitted.reshape(-1, size, size) + own[:, :, None] * np.eye(size)
        found[known] = np.einsum("ni,ni->n", vectors, np.linalg.solve(spread, vectors[:, :, None])[:, :, 0])
    return pa.array(found, pa.float64(), mask=np.isnan(found))

def _moments(cells: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sums = np.stack(cells["sums"].to_numpy())
    products = np.zeros((len(cells), len(PARTS), len(PARTS)))
    for at, (i, j) in enumerate(PAIRS):
        products[:, i, j] = products[:, j, i] = [row[at] for row in cells["products"]]
    return cells["n"].to_numpy(float), sums, products


def tightest_majority(n: np.ndarray, sums: np.ndarray, products: np.ndarray, prior: tuple | None = None,
                      share: float = 0.6, starts: int = 12, prior_weight: float = 30.0
                      ) -> tuple[np.ndarray, np.ndarray]:
    """Location and scatter of the ``share`` of rows with the smallest covariance determinant.

    Rows come as cells with counts, sums and cross products. From several starts, concentration steps
    take the cells nearest to the estimate until they hold the share, and estimate again; the start
    that ends with the smallest determinant wins, and is refined with all rows near it. ``prior``, a
    location and scatter, weighs like ``prior_weight`` rows, so that small groups lean on it.
    """
    size, floor = len(PARTS), np.diag([value ** 2 for value in TOLERANCE.values()])
    centres = sums / n[:, None]

    def estimate(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        total, first, second = n[chosen].sum(), sums[chosen].sum(0), products[chosen].sum(0)
        if prior is not None:
            mean, scatter = prior
            total, first = total + prior_weight, first + prior_weight * mean
            second = second + prior_weight * (scatter - floor + np.outer(mean, mean))
        mean = first / total
        return mean, second / total - np.outer(mean, mean) + floor

    def distances(mean: np.ndarray, scatter: np.ndarray) -> np.ndarray:
        apart = centres - mean
        return np.einsum("ij,jk,ik->i", apart, np.linalg.inv(scatter), apart)

    random, best = np.random.default_rng(7), None
    order = np.lexsort(centres.T)  # the result must not depend on the order of arrival
    n, sums, products, centres = n[order], sums[order], products[order], centres[order]
    for start in range(starts):
        chosen = (np.arange(len(n)) if start == 0 else
                  random.choice(len(n), min(len(n), size + 1), replace=False, p=n / n.sum()) if
                  np.count_nonzero(n) > size else np.array([start % len(n)]))
        for _ in range(30):
            near = np.argsort(distances(*estimate(chosen)), kind="stable")
            now = np.sort(near[: np.searchsorted(np.cumsum(n[near]), share * n.sum()) + 1])
            if np.array_equal(now, chosen):
                break
            chosen = now
        mean, scatter = estimate(chosen)
        found = np.linalg.slogdet(scatter)[1]
        if best is None or found < best[0] - 1e-12:
            best = found, mean, scatter
    usual = np.flatnonzero(distances(best[1], best[2]) <= chi_square(0.975, size))
    return estimate(usual) if len(usual) else best[1:]


def chi_square(probability: float, degrees: int) -> float:
    """The chi-square quantile, by Wilson and Hilferty's approximation."""
    from statistics import NormalDist

    part = 2 / (9 * degrees)
    return degrees * (1 - part + NormalDist().inv_cdf(probability) * part ** 0.5) ** 3


def _fit(cells: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    prior = None
    if "prior_mean" in cells:
        prior = np.array(cells["prior_mean"].iloc[0]), np.stack(cells["prior_scatter"].iloc[0]).reshape(
            len(PARTS), len(PARTS))
    mean, scatter = tightest_majority(*_moments(cells), prior)
    row = {key: cells[key].iloc[0] for key in keys}
    return pd.DataFrame([{**row, "mean": mean, "scatter": scatter.ravel(),
                          "spread": (scatter - np.diag([value ** 2 for value in TOLERANCE.values()])).ravel()}])


def flag_outliers(docs: DataFrame, text: str = "text", language: str = "lang", source: str = "source",
                  confidence: float = 0.999, min_words: int = 20, max_repeat_percent: int = 30
                  ) -> DataFrame:
    """Add ``quality``, a struct of the text's counts, ``base_failed``, ``distance`` and ``kept``.

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat_percent`` percent of
    them in repeated windows. ``kept``: not so, and the squared Mahalanobis ``distance`` from the
    text's language and source is within the chi-square quantile for ``confidence``.

    Missing and empty texts fail the base rules. Missing languages and sources are groups of their own.
    Repeated rows are judged alike. An empty table gives an empty result. Other columns stay as they
    are; one already named ``quality`` is kept and the new one gets an underscore in front.
    """
    out, cell, keys = unused_name(docs, "quality"), "_cell", ["_language", "_source"]
    count = F.arrow_udf(count_texts, "struct<" + ",".join(f"{name}:bigint" for name in COUNTS) + ">")
    counted = docs.withColumn(out, count(F.col(text)))
    counts, vector = F.col(out), _vector(F.col(out))
    failed = (counts["n_words"] < min_words) | (
        100 * counts["n_repeat_words"] > max_repeat_percent * counts["n_words"])
    top = [F.lit(np.log(50.0).item()), *[F.lit(1.0)] * (len(PARTS) - 1)]
    cells = (counted.filter(~failed)
             .select(F.col(language).alias(keys[0]), F.col(source).alias(keys[1]),
                     *[x.alias(name) for name, x in zip(PARTS, vector, strict=True)])
             .withColumn(cell, F.array(*[F.least(F.floor(F.col(name) / most * LEVELS), F.lit(LEVELS - 1))
                                         for name, most in zip(PARTS, top, strict=True)]))
             .groupBy(*keys, cell)
             .agg(F.count("*").alias("n"), *[F.sum(name).alias(f"s{i}") for i, name in enumerate(PARTS)],
                  *[F.sum(F.col(PARTS[i]) * F.col(PARTS[j])).alias(f"p{i}{j}") for i, j in PAIRS])
             .select(*keys, cell, "n", F.array(*[f"s{i}" for i in range(len(PARTS))]).alias("sums"),
                     F.array(*[f"p{i}{j}" for i, j in PAIRS]).alias("products")))
    cells = written(cells, "quality-cells")

    fitted = "mean array<double>, scatter array<double>, spread array<double>"
    lang_type = dict(cells.dtypes)[keys[0]]
    source_type = dict(cells.dtypes)[keys[1]]
    by_language = (cells.groupBy(keys[0], cell)
                   .agg(F.sum("n").alias("n"),
                        *[F.array(*[F.sum(F.col(name)[i]) for i in range(many)]).alias(name)
                          for name, many in (("sums", len(PARTS)), ("products", len(PAIRS)))])
                   .groupBy(keys[0])
                   .applyInPandas(lambda rows: _fit(rows, keys[:1]), f"{keys[0]} {lang_type}, {fitted}")
                   .select(F.col(keys[0]).alias("_of"), F.col("mean").alias("prior_mean"),
                           F.col("scatter").alias("prior_scatter")))
    usual = (cells.join(by_language, F.col(keys[0]).eqNullSafe(F.col("_of"))).drop("_of")
             .groupBy(*keys)
             .applyInPandas(lambda rows: _fit(rows, keys),
                            f"{keys[0]} {lang_type}, {keys[1]} {source_type}, {fitted}"))
    usual = written(usual.select(F.struct(*keys, "mean", "spread").alias(unused_name(docs, "_usual"))),
                    "quality-usual")
    group = usual.columns[0]

    measure = F.arrow_udf(squared_distances, "double")
    distance = measure(F.array(*[x - F.coalesce(F.col(group)["mean"][i], F.lit(0.0)) for i, x in enumerate(vector)]),
                       F.array(*_chance(counts)), F.col(group)["spread"])
    judged = counted.join(usual, counted[language].eqNullSafe(usual[group][keys[0]])
                          & counted[source].eqNullSafe(usual[group][keys[1]]), "left")
    near = F.coalesce(distance <= chi_square(confidence, len(PARTS)), F.lit(True))
    return judged.withColumn(out, F.struct(*[counts[name].alias(name) for name in COUNTS],
                                           failed.alias("base_failed"), distance.alias("distance"),
                                           (~failed & near).alias("kept"))).drop(group)


def keep_usual(docs: DataFrame) -> DataFrame:
    """The documents that pass the rules, with their columns unchanged."""
    judged = flag_outliers(docs)
    name = next(column for column in judged.columns if column not in docs.columns)
    return judged.filter(F.col(name)["kept"]).select(*docs.columns)
