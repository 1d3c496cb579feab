"""Language identification of mixed-language texts.

Every word is scored for every language by its letter trigrams. Scripts narrow the choice: a language
is a candidate for a word only if its own texts use the word's script. A Viterbi search then labels
the words of a text so that the scores are best in total, where each change of language costs a
penalty; so a borrowed word doesn't break a span, and a foreign passage does. A text's language is the
one whose spans hold most letters.

The model is learned from texts with known languages: one pass counts trigram buckets by language in
arrays of a fixed size, so it covers every text and stays as small for any corpus.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.llm.common import CAPITAL, SMALL, character_classes, chunks, codepoints, unused_name

#: First code points of letter ranges and the script they begin; 0 is any other script.
SCRIPTS = [(0x0000, 1), (0x0370, 2), (0x0400, 3), (0x0530, 4), (0x0590, 5), (0x0600, 6), (0x0700, 0),
           (0x0900, 7), (0x0980, 8), (0x0A00, 9), (0x0B00, 0), (0x0B80, 10), (0x0C00, 11), (0x0D00, 0),
           (0x0E00, 12), (0x0E80, 0), (0x10A0, 13), (0x1100, 14), (0x1200, 15), (0x1380, 0), (0x1E00, 1),
           (0x1F00, 2), (0x2000, 0), (0x2C60, 1), (0x2C80, 0), (0x3040, 16), (0x3100, 0), (0x3130, 14),
           (0x3190, 0), (0x31F0, 16), (0x3200, 0), (0x3400, 17), (0xA000, 0), (0xAC00, 14), (0xD7B0, 0),
           (0xF900, 17), (0xFB00, 1), (0xFB13, 0), (0x20000, 17), (0x323B0, 0)]
N_SCRIPTS = 18
BUCKETS = 1 << 15
#: A script is a language's own if it makes up this part of the letters in the language's texts.
OWN_SCRIPT = 0.01
SPANS = "struct<lang:string,score:double,spans:array<struct<start:int,end:int,lang:string>>>"


@functools.cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """For each code point: its lower case if that is one letter, 0 if it is no letter; its script."""
    classes = character_classes()
    lower = np.where((classes == SMALL) | (classes == CAPITAL), np.arange(len(classes)), 0).astype(np.uint32)
    for code in np.flatnonzero(classes == CAPITAL):
        small = chr(code).lower()
        lower[code] = ord(small) if len(small) == 1 else code
    firsts, names = zip(*SCRIPTS, strict=True)
    return lower, np.array(names, np.uint8)[np.searchsorted(firsts, np.arange(len(classes)), "right") - 1]


class Words:
    """The words (runs of letters) of several texts, with the trigram bucket of each letter."""

    def __init__(self, texts: list[str]):
        lower, scripts = _tables()
        codes = [codepoints(text) for text in texts]
        begins = np.cumsum([1, *[len(code) + 1 for code in codes]])  # texts are kept apart by a zero
        letters = np.zeros(begins[-1] + 1, np.uint32)
        for begin, code in zip(begins, codes, strict=False):
            letters[begin:begin + len(code)] = lower[code]
        at = np.flatnonzero(letters)
        mixed = (letters[at - 1] * np.uint32(0x9E3779B1)) ^ (letters[at] * np.uint32(0x85EBCA6B)) ^ (
            letters[at + 1] * np.uint32(0xC2B2AE35))
        self.buckets = ((mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(17)
        self.scripts = scripts[letters[at]]
        first = letters[at - 1] == 0
        self.starts = np.flatnonzero(first)  # of words, among the letters
        self.lengths = np.diff(np.append(self.starts, len(at)))
        where = at[self.starts]
        self.texts = np.searchsorted(begins, where, "right") - 1
        self.offsets = where - begins[self.texts]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        by_language: dict[str, list[str]] = {}
        for text, language in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            by_language.setdefault(language, []).append(text)
        for language, texts in by_language.items():
            own = counts.setdefault(language, np.zeros(BUCKETS + N_SCRIPTS, np.int64))
            for group in chunks(texts):
                words = Words([texts[at] for at in group])
                own[:BUCKETS] += np.bincount(words.buckets, minlength=BUCKETS)
                own[BUCKETS:] += np.bincount(words.scripts, minlength=N_SCRIPTS)
    for language, own in counts.items():
        used = np.flatnonzero(own)
        yield pa.RecordBatch.from_arrays([pa.array([language] * len(used)), pa.array(used.astype(np.int32)),
                                          pa.array(own[used])], ["lang", "bucket", "n"])


class Model:
    """Log-probabilities of trigram buckets by language, and the languages' scripts."""

    def __init__(self, counts: pd.DataFrame):
        self.languages = sorted(set(counts["lang"]))
        table = np.zeros((BUCKETS + N_SCRIPTS, len(self.languages)))
        table[counts["bucket"], np.searchsorted(self.languages, counts["lang"])] = counts["n"]
        grams, scripts = table[:BUCKETS] + 0.5, table[BUCKETS:]
        self.scores = np.log(grams / grams.sum(0)).astype(np.float32)
        self.allowed = scripts >= OWN_SCRIPT * np.maximum(scripts.sum(0), 1)

    def labels(self, words: Words, penalty: float) -> np.ndarray:
        """The language number of each word."""
        scores = np.add.reduceat(self.scores[words.buckets], words.starts)
        allowed = self.allowed[words.scripts[words.starts]]
        allowed |= ~allowed.any(1, keepdims=True)  # a script that no language uses rules out nothing
        return best_path(np.where(allowed, scores, scores.min() - 1000), words.texts, penalty)

    def identify(self, texts: list[str], penalty: float) -> list[dict]:
        """Language, share of letters and spans of each text; spans count code points."""
        found: list[dict] = [{"lang": None, "score": 0.0, "spans": []} for _ in texts]
        for group in chunks(texts):
            words = Words([texts[at] for at in group])
            if not len(words.starts):
                continue
            labels = self.labels(words, penalty)
            size = len(self.languages)
            letters = np.bincount(words.texts * size + labels, words.lengths, len(group) * size)
            letters = letters.reshape(-1, size)
            most, total = letters.argmax(1), letters.sum(1)
            new = np.flatnonzero(np.diff(labels, prepend=-1) | np.diff(words.texts, prepend=-1))
            last = np.append(new[1:], len(labels)) - 1
            for text, language, start, end in zip(
                    words.texts[new].tolist(), labels[new].tolist(), words.offsets[new].tolist(),
                    (words.offsets[last] + words.lengths[last]).tolist(), strict=True):
                found[group[text]]["spans"].append({"start": start, "end": end, "lang": self.languages[language]})
            for at, text in enumerate(group):
                if total[at]:
                    found[text] |= {"lang": self.languages[most[at]],
                                    "score": float(letters[at, most[at]] / total[at])}
        return found


def best_path(scores: np.ndarray, texts: np.ndarray, penalty: float) -> np.ndarray:
    """The label of each word for which a text's scores less ``penalty`` per change are largest.

    ``texts`` numbers the words' texts in ascending order. All texts advance together, a word a step.
    """
    begins = np.flatnonzero(np.diff(texts, prepend=-1))
    sizes = np.diff(np.append(begins, len(texts)))
    order = np.argsort(-sizes, kind="stable")
    begins, sizes = begins[order], sizes[order]
    longer = np.searchsorted(-sizes, -np.arange(sizes[0]))  # texts with more words than that
    total = scores[begins]
    own = np.arange(scores.shape[1], dtype=np.int16)
    came_from = np.empty(scores.shape, np.int16)
    for step in range(1, sizes[0]):
        now, at = total[:longer[step]], begins[:longer[step]] + step
        best = now.argmax(1)
        changed = now[np.arange(len(best)), best][:, None] - penalty
        came_from[at] = np.where(now >= changed, own, best[:, None])
        total[:longer[step]] = np.maximum(now, changed) + scores[at]
    label = total.argmax(1)
    labels = np.empty(len(texts), np.int64)
    labels[begins + sizes - 1] = label
    for step in range(sizes[0] - 1, 0, -1):
        at = begins[:longer[step]] + step
        label[:longer[step]] = labels[at - 1] = came_from[at, label[:longer[step]]]
    return labels


def learn(known: DataFrame, text: str = "text", language: str = "lang") -> Model:
    """A model of the languages of ``known``; rows without a text or a language teach nothing.

    All texts are counted. Only the sums by language and bucket, of which there are at most
    BUCKETS + N_SCRIPTS per language, reach the driver.
    """
    rows = known.select(F.col(text).alias("text"), F.col(language).alias("lang")).dropna()
    counts = (rows.mapInArrow(_count, "lang string, bucket int, n bigint")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")))
    return Model(counts.toPandas())


def identifier(spark: SparkSession, model: Model, penalty: float = 12.0):
    """A function from a text column to a struct of its language, score and spans.

    ``lang`` is null and ``score`` 0 for missing texts, texts without letters, and a model that knows
    no language. ``score`` is the part of the letters that lies in spans of the language.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf(SPANS)
    def identify(texts: pa.Array) -> pa.Array:
        found = shared.value.identify([text or "" for text in texts.to_pylist()], penalty) if (
            shared.value.languages) else [{"lang": None, "score": 0.0, "spans": []}] * len(texts)
        kinds = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())])
        return pa.array(found, pa.struct([("lang", pa.string()), ("score", pa.float64()),
                                          ("spans", pa.list_(kinds))]))

    return identify


def keep_identified(docs: DataFrame, least: float = 0.5, model: Model | None = None) -> DataFrame:
    """The documents with one language in at least the part ``least`` of their letters.

    Without a ``model``, one is learned from the languages that the documents themselves name. Where no
    language is known at all, every document with a letter is kept.
    """
    model = model or learn(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    identify = identifier(docs.sparkSession, model)
    found = unused_name(docs, "language")
    named = docs.withColumn(found, identify(F.col("text")))
    return named.filter(F.col(found)["lang"].isNotNull() & (F.col(found)["score"] >= least)).select(*docs.columns)
