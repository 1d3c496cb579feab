"""Periodic runs: stretches of a text that repeat the same words over and over.

A run is a stretch of words with a smallest period that neither neighbour extends. Every run holds a
Lyndon root: a word sequence of one period's length that is smaller than all its own suffixes, and that
is the longest such sequence beginning where it does, under the order of the words or under the reverse
order. The first phase of Baier's suffix sorter groups all positions by that longest sequence, without
sorting the suffixes. Roots of one group that follow each other directly are a repetition, and comparing
the words around them extends it to the whole run.

Only words in windows that occur twice in their text can belong to a run of three periods, so the rest of
a text is passed over.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from gamepulse.llm.common import chunks, mixed, window_hashes, word_hashes

#: A run has at least so many words, and so many periods.
SHORTEST, TIMES = 24, 3
#: Every window of so many words in a run occurs in it twice.
WINDOW = SHORTEST // TIMES
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
FOUND = "struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>"

Run = tuple[int, int, int]


def lyndon_groups(word: list[int]) -> tuple[list[int], list[int]]:
    """Group of each position, and the sequence length of each group.

    Positions are in one group if the longest Lyndon words that begin there are equal. Groups begin as the
    distinct letters, 0 to the greatest one. From the greatest group down, each position hands its sequence
    to the nearest position before it whose group is still to come, whose own sequence it continues.
    """
    letters = max(word, default=-1) + 1
    members: list[list[int]] = [[] for _ in range(letters)]
    for at, letter in enumerate(word):
        members[letter].append(at)
    group = list(word)
    length, size = [1] * letters, [len(own) for own in members]
    below, above = list(range(-1, letters - 1)), list(range(1, letters + 1))
    open_before = list(range(len(word) + 1))  # 1 + the nearest open position before; shortened as it is followed
    now = letters - 1
    while now >= 0:
        here = [at for at in members[now] if group[at] == now]
        for at in here:
            open_before[at + 1] = at
        times: dict[int, int] = {}
        for at in here:
            top = at
            while open_before[top] != top:
                open_before[top] = top = open_before[open_before[top]]
            open_before[at + 1] = top
            if top:
                times[top - 1] = times.get(top - 1, 0) + 1
        moves: dict[tuple[int, int], list[int]] = {}
        for at, count in times.items():
            moves.setdefault((count, group[at]), []).append(at)
        # More copies of a greater sequence sort higher: they are put in place first, lower ones below them.
        for count, old in sorted(moves, reverse=True) if len(moves) > 1 else moves:
            moved = moves[count, old]
            longer = length[old] + count * length[now]
            if len(moved) == size[old]:
                length[old] = longer
                continue
            new, next_up = len(members), above[old]
            members.append(moved)
            length.append(longer)
            size.append(len(moved))
            size[old] -= len(moved)
            below.append(old)
            above.append(next_up)
            above[old] = below[next_up] = new
            for at in moved:
                group[at] = new
        now = below[now]
    return group, length


def shared(left: np.ndarray, right: np.ndarray) -> int:
    """How many words two sequences have in common from their beginnings on."""
    size = min(len(left), len(right))
    left, right, done, width = left[:size], right[:size], 0, 32
    while done < size:
        differ = left[done:done + width] != right[done:done + width]
        if differ.any():
            return done + int(differ.argmax())
        done += width
        width *= 2
    return size


def runs_of(words: np.ndarray) -> set[Run]:
    """Start, length and period of all runs in a sequence of word numbers (from 0, without gaps)."""
    found: set[Run] = set()
    for order in (words, words.max(initial=0) - words):
        group, length = map(np.array, lyndon_groups(order.tolist()))
        period = length[group]
        at = np.arange(len(words))
        again = at + period < len(words)
        again[again] = group[at[again]] == group[(at + period)[again]]
        # The first root of a series of copies stands for it.
        first = again.copy()
        first[(at + period)[again]] = False
        first = np.flatnonzero(first)
        # The run goes on for at least so many words from there.
        reach = np.maximum(SHORTEST, TIMES * period[first]) - period[first]
        first = first[first + reach < len(words) + 1]
        for start, size in zip(first.tolist(), period[first].tolist(), strict=True):
            last = start + max(SHORTEST, TIMES * size) - size
            if last > start + size and words[last - 1] != words[last - 1 - size]:
                continue
            before = shared(words[:start][::-1], words[:start + size][::-1])
            total = before + size + shared(words[start:], words[start + size:])
            if total >= max(SHORTEST, TIMES * size):
                found.add((start - before, total, size))
    return found


def repeated_stretches(hashes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last + 1 word of the stretches in which every window of words occurs twice in its text."""
    starts = window_hashes(hashes, WINDOW)
    text = np.repeat(np.arange(len(sizes)), sizes)
    inside = text[:len(starts)] == text[WINDOW - 1:]
    keys = mixed(starts + text[:len(starts)].astype(np.uint64))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    twice = np.zeros(len(starts) + 2, bool)
    twice[1 + order[1:][same]] = twice[1 + order[:-1][same]] = True
    twice[1:-1] &= inside
    # Windows of different texts are never in one stretch: those between them are not inside a text.
    first, last = np.flatnonzero(np.diff(twice.astype(np.int8))).reshape(-1, 2).T
    long = last - first > SHORTEST - WINDOW
    return first[long], last[long] + WINDOW - 1


def found_runs(texts: list[str]) -> list[list[Run]]:
    """The runs of each text, by start and period."""
    found: list[list[Run]] = [[] for _ in texts]
    for group in chunks(texts):
        hashes, sizes = word_hashes([texts[at] for at in group])
        if len(hashes) < SHORTEST:
            continue
        ends = np.cumsum(sizes)
        for first, last in zip(*repeated_stretches(hashes, sizes), strict=True):
            own = int(np.searchsorted(ends, first, "right"))
            shift = int(first - ends[own] + sizes[own])
            words = np.unique(hashes[first:last], return_inverse=True)[1]
            found[group[own]] += [(start + shift, length, period) for start, length, period in runs_of(words)]
    return [sorted(own, key=lambda run: (run[0], run[2])) for own in found]


def collapsed(text: str, runs: list[Run]) -> bytes:
    """The text's words joined by blanks, without those that only repeat the first period of a run."""
    words = text.encode().split()
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        words = compress(words, kept.tolist())
    return b" ".join(words)


def _search(texts: pa.Array) -> pa.Array:
    values = [text or "" for text in texts.to_pylist()]
    runs = found_runs(values)
    parts = [pa.array([[run[part] for run in own] for own in runs], pa.list_(pa.int64())) for part in range(3)]
    rows = pa.StructArray.from_arrays([part.flatten() for part in parts], fields=list(RUN))
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(parts[0].offsets, rows),
         pa.array([collapsed(*pair) for pair in zip(values, runs, strict=True)], pa.string())], ["runs", "collapsed"])


def find_runs(text: Column) -> Column:
    """``runs`` of a text column, by start and period, and the text ``collapsed`` to one period of each.

    Words are separated by blanks and ASCII control spaces, and are numbered from 0. Missing texts, empty
    ones and those without words have no runs and an empty collapsed text. Repeated rows get equal results.
    A text's repeated stretches are searched at once, in some 100 bytes a word.
    """
    return F.arrow_udf(_search, FOUND)(text)


def strongest(runs: Column) -> Column:
    """The run with the most periods; of equals the first, then the one of the shortest period. Null without runs."""
    none = F.get(F.filter(runs, lambda run: F.lit(False)), F.lit(0))

    def better(best: Column, run: Column) -> Column:
        return F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)

    return F.aggregate(runs, none, better)
