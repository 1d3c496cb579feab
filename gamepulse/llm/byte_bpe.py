"""Byte-level byte-pair encoding of texts with a published rank table, and decoding.

A text is split by the table's pattern; each piece is a token if the table has it, and is otherwise
built up from its bytes by merging, again and again, the neighbours whose joined bytes rank lowest.
Words repeat, so the merges are folded over the distinct words of a batch of texts, all of them side by
side in arrays. Decoding joins the tokens' bytes with Spark's own functions.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from gamepulse.llm.common import chunks, release_memory

#: How the rank tables' texts are split before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: Characters of text whose words are merged together.
BATCH = 1_000_000
#: Texts that are held as Python objects at once.
ROWS = 1_000
NO_RANK = 1 << 40
#: Longer pieces are merged alone, with a heap.
LONG = 64

Ranks = dict[bytes, int]


def read_ranks(folder: str | None = None, name: str = RANKS_FILE) -> Ranks:
    """Token bytes and ranks; ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_bytes(piece: bytes, ranks: Ranks) -> tuple[int, ...]:
    """Token ids of one piece: the lowest-ranked neighbours merge first, the leftmost of equals.

    A heap holds the possible merges, so that a piece of any length takes n log n steps.
    """
    whole = ranks.get(piece)
    if whole is not None:
        return (whole,)
    size = len(piece)
    ends = list(range(1, size + 1))  # where the part that begins here ends; 0 once merged away
    before = list(range(-1, size - 1))
    heap = [(rank, at, at + 2) for at in range(size - 1)
            if (rank := ranks.get(piece[at:at + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, at, end = heapq.heappop(heap)
        middle = ends[at]
        if middle == 0 or middle >= end or ends[middle] != end:
            continue  # one of the two has merged with another since
        ends[at], ends[middle] = end, 0
        if end < size:
            before[end] = at
            if (rank := ranks.get(piece[at:ends[end]])) is not None:
                heapq.heappush(heap, (rank, at, ends[end]))
        if at and (rank := ranks.get(piece[before[at]:end])) is not None:
            heapq.heappush(heap, (rank, before[at], end))
    ids, at = [], 0
    while at < size:
        ids.append(ranks[piece[at:ends[at]]])
        at = ends[at]
    return tuple(ids)


class Encoder:
    """Encodes many texts at once: every distinct piece is merged once, all of them side by side."""

    def __init__(self, ranks: Ranks, pattern: str = SPLIT):
        self.ranks = ranks
        self.pieces = regex.compile(pattern)
        # No piece reaches from another character over a blank, so texts can be cut there.
        self.spread = regex.compile(r" \s|\s ")
        self.cuts = regex.compile(r"(?<=\S)(?= )")
        self.of_byte = np.array([ranks[bytes([byte])] for byte in range(256)], np.int64)
        pairs = sorted((ranks[token[:cut]] << 32 | ranks[token[cut:]], rank) for token, rank in ranks.items()
                       for cut in range(1, len(token)) if token[:cut] in ranks and token[cut:] in ranks)
        self.pairs, self.pair_ranks = np.array([*pairs, (1 << 62, NO_RANK)], np.int64).T.copy()

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of tokens, which is also the token that it merges into."""
        pairs = left << 32 | right
        at = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[at] == pairs, self.pair_ranks[at], NO_RANK)

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces in a row, and how many each has.

        In each round every piece merges its lowest-ranked pair, the leftmost of equals; pieces without
        a pair are finished.
        """
        alone = [(at, token) for at, piece in enumerate(pieces) if piece in self.ranks or len(piece) > LONG
                 for token in merge_bytes(piece, self.ranks)]
        finished = [tuple(np.array(alone, np.int64).reshape(-1, 2).T)]
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        piece = np.repeat(np.arange(len(pieces)), sizes)
        going = np.ones(len(pieces), bool)
        going[finished[0][0]] = False
        going = going[piece]
        tokens, piece = self.of_byte[np.frombuffer(b"".join(pieces), np.uint8)[going]], piece[going]
        ranks = np.full(len(tokens), NO_RANK)
        ranks[:-1] = np.where(piece[:-1] == piece[1:], self._rank(tokens[:-1], tokens[1:]), NO_RANK)
        while len(tokens):
            starts = np.flatnonzero(np.diff(piece, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(np.append(starts, len(piece))))
            going = lowest != NO_RANK
            finished.append((piece[~going], tokens[~going]))
            tokens, piece, ranks, lowest = tokens[going], piece[going], ranks[going], lowest[going]
            merged = np.flatnonzero(ranks == lowest)
            merged = merged[np.diff(piece[merged], prepend=-1) != 0]
            tokens[merged] = ranks[merged]
            rest = np.ones(len(tokens), bool)
            rest[merged + 1] = False
            tokens, piece, ranks = tokens[rest], piece[rest], ranks[rest]
            merged -= np.arange(len(merged))
            for left in (merged, merged[merged > 0] - 1):
                right = np.minimum(left + 1, len(tokens) - 1)
                ranks[left] = np.where((piece[left] == piece[right]) & (left != right),
                                       self._rank(tokens[left], tokens[right]), NO_RANK)
        piece, tokens = (np.concatenate(part) for part in zip(*finished, strict=True))
        return tokens[np.argsort(piece, kind="stable")], np.bincount(piece, minlength=len(pieces))

    def _words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in a row, and how many each has."""
        numbers: defaultdict[str, int] = defaultdict(count().__next__)
        found = [self.pieces.findall(word) for word in words]
        picked = np.fromiter(map(numbers.__getitem__, chain.from_iterable(found)), np.int64)
        tokens, sizes = self.merge([piece.encode() for piece in numbers])
        return picked_rows(tokens, sizes, picked, np.fromiter(map(len, found), np.int64, len(found)))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        encoded = [np.empty(0, np.int32)] * len(texts)
        for group in chunks(texts, BATCH):
            number = count().__next__
            as_is, after_blank = defaultdict(number), defaultdict(number)
            picked = []
            for text in map(texts.__getitem__, group):
                if self.spread.search(text):
                    picked.append(list(map(as_is.__getitem__, self.cuts.split(text))))
                else:
                    first, *rest = text.split(" ")
                    picked.append([as_is[first], *map(after_blank.__getitem__, rest)])
            words = [""] * (len(as_is) + len(after_blank))
            for word, at in as_is.items():
                words[at] = word
            for word, at in after_blank.items():
                words[at] = " " + word
            sizes = np.fromiter(map(len, picked), np.int64, len(picked))
            tokens, sizes = picked_rows(*self._words(words), np.fromiter(chain.from_iterable(picked), np.int64), sizes)
            for at, ids in zip(group, np.split(tokens.astype(np.int32), np.cumsum(sizes)[:-1]), strict=True):
                encoded[at] = ids
        return encoded


def picked_rows(values: np.ndarray, sizes: np.ndarray, picked: np.ndarray, groups: np.ndarray
                ) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a ragged array in the order of ``picked``, joined in groups of so many rows each."""
    own = sizes[picked]
    shift = np.cumsum(sizes)[picked] - np.cumsum(own)  # from a value's new place to its old one
    joined = values[np.arange(own.sum()) + np.repeat(shift, own)]
    return joined, np.bincount(np.repeat(np.arange(len(groups)), groups), own, len(groups)).astype(np.int64)


def encoder(spark: SparkSession, ranks: Ranks):
    """A function from a text column to its token ids, ``array<int>``; missing texts have none.

    The rank table (a fixed file of some 50,000 entries) is sent to each executor once.
    """
    shared = spark.sparkContext.broadcast(ranks)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release_memory()  # what earlier stages have left in this process
        own = Encoder(shared.value)
        for texts in batches:
            parts = []
            for begin in range(0, len(texts), ROWS):
                ids = own.encode([text or "" for text in texts.slice(begin, ROWS).to_pylist()])
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                parts.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *ids]))))
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return encode


def decoded(ids: Column, ranks: Ranks) -> Column:
    """The bytes that token ids stand for: each id's piece from a literal table, joined."""
    table = [""] * (1 + max(ranks.values(), default=0))
    for token, rank in ranks.items():
        table[rank] = token.hex()
    pieces = F.split(F.lit(",".join(table)), ",")
    return F.unhex(F.array_join(F.transform(ids, lambda token: F.get(pieces, token)), ""))


def ids_text(ids: Column) -> Column:
    """Token ids in decimal, joined by commas."""
    return F.array_join(ids.cast("array<string>"), ",")
