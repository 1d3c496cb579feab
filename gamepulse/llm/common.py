"""Small helpers that the corpus operators share."""

from __future__ import annotations

import ctypes
import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gamepulse.session import new_work_folder

#: A word: any run of characters other than the blank and the ASCII control spaces.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WORD = re.compile(WORD_PATTERN)

OTHER, SPACE, SMALL, CAPITAL, SYMBOL = range(5)
SYMBOLS = "#*$%&|<>"


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet in the cluster's shared folder and read it back.

    Whatever reads the result starts from files that every executor can reach, so a lost executor
    costs no recomputation of the steps before it.
    """
    path = new_work_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it (in any case)."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def codepoints(text: str) -> np.ndarray:
    """The text's code points as an array."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


@functools.cache
def character_classes() -> np.ndarray:
    """For each code point: capital letter, other letter, symbol, space or anything else."""
    table = np.full(0x110000, OTHER, np.uint8)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            table[code] = CAPITAL if char.isupper() else SMALL
        elif char.isspace():
            table[code] = SPACE
    table[[ord(char) for char in SYMBOLS]] = SYMBOL
    return table


def release_memory() -> None:
    """Give memory that is free again back to the system.

    Python workers live on between stages, and the C library keeps what large arrays have used. Where it has no
    such function, nothing happens.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


#: Characters of text that are worked on at once.
CHUNK = 500_000
#: Bytes of rows that go to a Python worker at once; a longer row goes alone.
BATCH_BYTES = 4 << 20


def bound_batches(spark: SparkSession) -> None:
    """Let the session send rows to Python workers by size, so that long texts don't add up in one batch."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def chunks(texts: list[str], size: int = CHUNK) -> Iterator[list[int]]:
    """Positions of the texts, longest first, in groups of at most ``size`` characters or one text."""
    group, held = [], 0
    for at in sorted(range(len(texts)), key=lambda at: -len(texts[at])):
        if group and held + len(texts[at]) > size:
            yield group
            group, held = [], 0
        group.append(at)
        held += len(texts[at])
    if group:
        yield group
    release_memory()


def mixed(values: np.ndarray) -> np.ndarray:
    """A good 64-bit hash of each number."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BYTES = mixed(np.arange(1, 257, dtype=np.uint64))


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of the texts, and the number of words of each text."""
    encoded = [text.encode("utf-8", "surrogatepass") for text in texts]
    data = np.frombuffer(b" ".join(encoded) + b" ", np.uint8)
    at = np.flatnonzero(~_SPACES[data])
    if not len(at):
        return np.empty(0, np.uint64), np.zeros(len(texts), np.int64)
    first = np.flatnonzero(np.diff(at, prepend=-2) > 1)
    sizes = np.diff(np.append(first, len(at)))
    place = np.arange(len(at)) - np.repeat(first, sizes)
    powers = np.cumprod(np.full(sizes.max(), 0x9E3779B97F4A7C15, np.uint64))
    hashes = mixed(np.add.reduceat(_BYTES[data[at]] * powers[place], first))
    ends = np.cumsum([len(text) + 1 for text in encoded])
    return hashes, np.diff(np.searchsorted(at[first], ends), prepend=0)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` hashes, by where it begins; the last ``size`` - 1 are missing."""
    total = np.zeros(max(len(hashes) - size + 1, 0), np.uint64)
    for step in range(size if len(total) else 0):
        total = total * np.uint64(0xD6E8FEB86659FD93) + hashes[step:step + len(total)]
    return mixed(total)
