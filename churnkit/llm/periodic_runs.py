"""Runs: stretches of a text that repeat the same few words over and over.

A run of period q is a stretch in which every word equals the word q places before it, and
that no neighbouring word extends.  Runs come from stuck generators, menus and tables that
were scraped badly; only their first period says anything.

The suffixes of a text, in sorted order, form a tree: all suffixes that share their first
words lie together.  Two places form a *maximal pair* if the words from there on agree, but
neither the words before nor those behind the common part do.  A maximal pair of places q
apart with a common part of l words is exactly a run of period q and length q + l.  The tree
is walked from the deepest intervals up.  Each interval lists its places and the class of
each, the word on its left, and pairs are formed where two intervals meet.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.llm.words import chunks_of, slices, sums

#: Fewest words of a run, and fewest times that it holds its period.
LEAST_WORDS, LEAST_TIMES = 6, 4
#: Words that all pairs are compared by at once; longer common parts are measured one by one.
STEPS = 32

RUNS = "array<struct<start: long, length: long, period: long>>"


def suffix_order(text: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Places in the order of the words from there on, text by text.

    Each text ends with one word that occurs nowhere else in it.  Suffixes are first sorted by
    as many words as fit a 64-bit number.  Then those still tied are sorted by the ranks of the
    places behind the words that they share, which doubles the words compared each time.
    """
    n, kinds = len(words), int(words.max()) + 1
    shared = max(1, (62 - int(text[-1]).bit_length()) // kinds.bit_length())
    key = text.astype(np.int64)
    for k in range(shared):
        key = key * kinds + np.roll(words, -k)
    order, slots, rank = np.arange(n), np.arange(n), np.empty(n, np.int64)
    while len(slots):
        turn = np.argsort(key, kind="stable")
        key, order[slots] = key[turn], order[slots][turn]
        same = np.concatenate([[False], key[1:] == key[:-1], [False]])
        rank[order[slots]] = slots[np.maximum.accumulate(np.where(same[:-1], 0, np.arange(len(slots))))]
        slots = slots[same[:-1] | same[1:]]
        key = rank[order[slots]] * n + rank[order[slots] + shared]
        shared *= 2
    return order


def common_words(text: np.ndarray, words: np.ndarray, order: np.ndarray) -> np.ndarray:
    """How many words each suffix shares with the one before it in ``order``.

    If the words on the left of both agree as well, the count is one less than at the place on
    the left.  So only the other places are compared, which costs n log n steps at most.
    """
    before = np.empty_like(order)
    before[order] = np.roll(order, 1)
    own = (words[np.arange(len(words)) - 1] != words[before - 1]) | (text != text[before])
    places = np.flatnonzero(own)
    length, live = np.zeros(len(places), np.int64), np.flatnonzero(text[places] == text[before[places]])
    for _ in range(STEPS):
        a = places[live] + length[live]
        live = live[words[a] == words[before[places[live]] + length[live]]]
        length[live] += 1
    for k in live.tolist():
        a, b, size = places[k] + STEPS, before[places[k]] + STEPS, STEPS
        while True:
            x, y = words[a : a + size], words[b : b + size]
            differ = np.flatnonzero(x[: len(y)] != y[: len(x)])
            if len(differ):
                length[k] = a + differ[0] - places[k]
                break
            a, b, size = a + size, b + size, 2 * size
    at = np.cumsum(own) - 1  # the last place on the left that was compared
    return (length[at] - (np.arange(len(words)) - places[at]))[order]


def interval_pairs(places: list[int], common: list[int], left: list[int], times: int) -> Iterator[tuple[int, int, int]]:
    """Maximal pairs ``(place, distance, common words)`` of an interval whose distance allows a run.

    ``common[k]`` is what the suffixes at ``places[k - 1]`` and ``places[k]`` share.  If a string
    holds its smallest period at least twice, it occurs nowhere between two occurrences that lie
    one period apart.  So each place is only compared with its neighbours on either side.
    """
    klass = dict(zip(places, left, strict=True))

    def joined(a: tuple[list[int], set[int]], b: tuple[list[int], set[int]], depth: int) -> tuple[list[int], set[int]]:
        (few, own), (many, others) = sorted((a, b), key=lambda node: len(node[0]))
        if len(own) > 1 or own != others:  # there are two places of different classes
            for place in few:
                at = bisect_left(many, place)
                for start, end in ((many[at - 1] if at else None, place), (place, many[at] if at < len(many) else None)):
                    if None not in (start, end) and (end - start) * (times - 1) <= depth and klass[start] != klass[end]:
                        found.append((start, end - start, depth))
        for place in few:
            insort(many, place)
        return many, own | others

    found: list[tuple[int, int, int]] = []
    waiting: list[tuple[int, tuple[list[int], set[int]]]] = []  # intervals to the left, and what they share with the next
    node = ([places[0]], {left[0]})
    for place, depth in zip(places[1:], common[1:], strict=True):
        while waiting and waiting[-1][0] >= depth:
            shared, other = waiting.pop()
            node = joined(other, node, shared)
        waiting.append((depth, node))
        node = ([place], {klass[place]})
    while waiting:
        shared, other = waiting.pop()
        node = joined(other, node, shared)
    return iter(found)


def runs_of(sizes: np.ndarray, codes: np.ndarray, least: int = LEAST_WORDS, times: int = LEAST_TIMES) -> np.ndarray:
    """All runs of texts with ``sizes`` words each: rows of text, start, length and smallest period, in this order."""
    if not len(codes):
        return np.empty((0, 4), np.int64)
    # Behind each text comes a word of its own.
    text = np.repeat(np.arange(len(sizes)), sizes + 1)
    ends = np.cumsum(sizes + 1) - 1
    words = np.full(len(text), codes.max() + 1, np.int64)
    words[np.delete(np.arange(len(text)), ends)] = codes
    order = suffix_order(text, words)
    common, left = common_words(text, words, order), words[order - 1]

    deep = common >= min(max(least - q, (times - 1) * q) for q in range(1, least + 1))
    interval = np.cumsum(~deep)
    # Where all words on the left agree, no pair is maximal.
    mixed = np.bincount(interval, deep & (left != np.roll(left, 1))) > 0
    slots = np.flatnonzero(mixed[interval])
    cuts = np.flatnonzero(np.diff(interval[slots])) + 1
    pairs = [
        pair
        for k in np.split(slots, cuts) if len(k)
        for pair in interval_pairs(order[k].tolist(), common[k].tolist(), left[k].tolist(), times)
    ]
    place, period, shared = np.array(pairs, np.int64).reshape(-1, 3).T
    start, length = place - (ends - sizes)[text[place]], period + shared
    found = np.column_stack([text[place], start, length, period])[length >= np.maximum(least, times * period)]
    # A stretch also shows multiples of its smallest period.
    found = found[np.lexsort(found.T[::-1])]
    fresh = np.ones(len(found), bool)
    fresh[1:] = (found[1:, :3] != found[:-1, :3]).any(axis=1)
    found = found[fresh]
    return found[np.lexsort(found[:, [3, 1, 0]].T)]


def collapse_runs(docs: DataFrame, least: int = LEAST_WORDS, times: int = LEAST_TIMES) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` for every row of ``docs``.

    Words are what white space of ASCII separates, numbered from 0.  ``runs`` lists every run of
    at least ``least`` words that holds its period ``times`` times (3 or more), by start, then
    period.  ``collapsed`` is the text with only the first period of each run, its words joined
    by single spaces.  A word that lies in several runs goes if any of them drops it.

    A null or empty text has no runs and collapses to an empty one.  Repeated rows and repeated
    or null ids each keep a row of their own.  An empty table gives an empty result.  Columns
    other than ``doc_id`` and ``text`` are not read.
    """
    if times < 3:
        raise ValueError("a run must hold its period at least 3 times")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sizes, codes, words = chunks_of(batch["text"])
            runs = runs_of(sizes, codes, least, times)
            begins = np.cumsum(sizes) - sizes
            marks = np.zeros(len(codes) + 1, np.int64)
            first = begins[runs[:, 0]] + runs[:, 1]
            np.add.at(marks, first + runs[:, 3], 1)
            np.add.at(marks, first + runs[:, 2], -1)
            kept = np.cumsum(marks[:-1]) == 0
            offsets = lambda counts: pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
            texts = pa.ListArray.from_arrays(offsets(sums(kept, sizes)), words.take(pa.array(codes[kept])))
            columns = [pa.array(column) for column in runs[:, 1:].T]
            yield pa.record_batch({
                "doc_id": batch["doc_id"],
                "runs": pa.ListArray.from_arrays(
                    offsets(np.bincount(runs[:, 0], minlength=len(sizes))),
                    pa.StructArray.from_arrays(columns, ["start", "length", "period"]),
                ),
                "collapsed": pc.binary_join(texts, " "),
            })

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, f"doc_id long, runs {RUNS}, collapsed string")


def summarize_runs(found: DataFrame) -> DataFrame:
    """Per document the number of runs, its strongest run, and fingerprints of the runs and of the collapsed text.

    The strongest run holds its period most often; ties go to the first start, then the smallest
    period.  ``exponent_milli`` is how often, in thousandths, rounded down.  The fingerprints show
    whether two versions of a corpus differ.  Without a run the columns of the strongest are null.
    """
    stronger = lambda best, run: F.when(
        best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run
    ).otherwise(best)
    none = F.lit(None).cast("struct<start: long, length: long, period: long>")
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.aggregate("runs", none, stronger).alias("strongest"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    ).select(
        "doc_id", "n_runs", "strongest.*",
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        "runs_sha256", "collapsed_sha256",
    )
