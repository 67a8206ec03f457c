"""Near-copies among documents, by weighted MinHash signatures made with darts.

A document is a set of shingles (runs of five words), each with the number of times it
occurs as its weight.  Darts are thrown at a board on which a shingle covers one cell for
each occurrence.  A dart's place and arrival time follow from a hash of the cell alone, so
documents that share a cell share its darts.  A document keeps, for each coordinate of its
signature, the earliest dart that hits one of its cells.  Two documents keep the same dart
with a probability equal to the weighted Jaccard similarity of their shingles.  Only about
as many darts as the signature needs are thrown, however long the document is.

Documents that agree on a band of coordinates are compared by their real shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm.components import connected_components
from churnkit.llm.words import chunks_of, gathered, saved, slices, sums
from churnkit.sources.tables import read_table

#: Words in a shingle.
SHINGLE = 5
#: Least weighted Jaccard similarity of near-copies.
SIMILARITY = 0.8
#: Bands of a signature and coordinates in each: texts share a band in 99.9 % of cases at a similarity of 0.8,
#: but in 15 % at 0.5, so that a common passage does not gather many texts in a band.
BANDS, ROWS = 40, 8
#: Texts of a band up to which all its pairs are compared at once.
SMALL_BAND = 9
#: Sizes of texts within this factor are in the same step.
SIZE_STEP = 1.05
#: Texts that are signed at once: each needs some 2,500 darts, whatever its length.
SIGNED = 100

_ODD = np.uint64(0x9E3779B97F4A7C15)  # 2^64 divided by the golden ratio


def mixed(x: np.ndarray) -> np.ndarray:
    """Hash 64-bit numbers so that every bit depends on all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingles_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The number of shingles of each text, and the hashes of all shingles.

    Words are what stands between white space, A to Z in lower case.  A text of one to four
    words is a single shingle; one without words, or a null text, has none.
    """
    sizes, codes, words = chunks_of(texts, lower=True)
    hashes = pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False)[codes]
    # Short texts are filled up with a word that no text has.
    missing = np.where(sizes > 0, np.maximum(0, SHINGLE - sizes), 0)
    hashes = np.insert(hashes, np.repeat(np.cumsum(sizes), missing), _ODD)
    sizes = sizes + missing
    counts = np.maximum(0, sizes - SHINGLE + 1)
    rolled = np.zeros(max(0, len(hashes) - SHINGLE + 1), np.uint64)
    for k in range(SHINGLE):
        rolled = mixed(rolled + _ODD) + hashes[k : len(rolled) + k]
    return counts, gathered(mixed(rolled), np.cumsum(sizes) - sizes, counts)


def cells_of(counts: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """One number for each cell on the board: a shingle and which of its occurrences in the text it is."""
    text = np.repeat(np.arange(len(counts)), counts)
    order = np.lexsort((shingles, text))
    ordered = shingles[order]
    new = np.ones(len(order), bool)
    new[1:] = (ordered[1:] != ordered[:-1]) | (text[order][1:] != text[order][:-1])
    occurrence = np.arange(len(order)) - np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    return np.where(occurrence == 0, ordered, mixed(ordered + occurrence.astype(np.uint64) * _ODD))


def signatures(counts: np.ndarray, cells: np.ndarray, size: int) -> np.ndarray:
    """A row of ``size`` dart hashes for each text with cells; other rows are 0.

    The darts that hit a cell arrive at random times, one per unit of time on average.  A
    text with n cells first takes those of the first t / n units, where t darts leave few
    coordinates without one, and twice the time as long as any is left.
    """
    signature = np.zeros((len(counts), size), np.uint64)
    text = np.repeat(np.arange(len(counts)), counts)
    until = size * (np.log(size) + 2) / np.maximum(counts, 1)
    open_texts = counts > 0
    while open_texts.any():
        taken = open_texts[text]
        row, dart = text[taken], cells[taken]
        time = np.zeros(len(row))
        earliest = np.full((len(counts), size), np.inf)
        hits = []
        while len(row):
            dart = mixed(dart + _ODD)
            time = time - np.log1p(-(dart >> np.uint64(11)).astype(np.float64) * 2.0**-53)
            soon = time < until[row]
            row, dart, time = row[soon], dart[soon], time[soon]
            hits.append((row, dart, time))
        row, dart, time = (np.concatenate(part) for part in zip(*hits, strict=True))
        coordinate = (mixed(dart ^ _ODD) % np.uint64(size)).astype(np.int64)
        order = np.argsort(-time, kind="stable")  # the earliest is written last
        earliest[row[order], coordinate[order]] = time[order]
        signature[row[order], coordinate[order]] = dart[order]
        open_texts &= np.isinf(earliest).any(axis=1)
        until = until * 2
    return signature


def band_keys(texts: pa.Array, bands: int = BANDS, rows: int = ROWS) -> tuple[np.ndarray, np.ndarray]:
    """The number of band keys of each text (``bands``, or 0 for a text without words), and all keys."""
    counts, shingles = shingles_of(texts)
    signature = signatures(counts, cells_of(counts, shingles), bands * rows).reshape(len(counts), bands, rows)
    keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), (len(counts), bands))
    for k in range(rows):
        keys = mixed(keys * _ODD + signature[:, :, k])
    return np.where(counts > 0, bands, 0), keys[counts > 0].ravel().view(np.int64)


def weighted_jaccard(a: np.ndarray, b: np.ndarray) -> float:
    """Similarity of two sorted arrays of cells."""
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / max(1, len(a) + len(b) - shared)


def similar_pairs(pairs: DataFrame, cells: DataFrame, similarity: float) -> DataFrame:
    """The rows of ``pairs`` (``a``, ``b``) whose texts are at least that similar, by their ``cells`` (``key``, ``cells``)."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 500):
            a, b = ([np.frombuffer(x, np.uint32) for x in batch[name].to_pylist()] for name in ("cells_a", "cells_b"))
            close = [weighted_jaccard(x, y) >= similarity for x, y in zip(a, b, strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(close, pa.bool_()))

    side = lambda name: cells.select(F.col("key").alias(name), F.col("cells").alias(f"cells_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "cells_a", "cells_b").mapInArrow(
        compare, "a string, b string"
    )


def by_sizes(rare: DataFrame, similarity: float) -> tuple[DataFrame, DataFrame]:
    """The rows of ``rare`` as the smaller text, a, and as the larger one, b, of a pair, once for each step of sizes of the other.

    From the first cell that two texts share on, enough must be left to share: a fixed part of
    both sizes together.  So the ``rest`` of a text from a cell on tells which sizes the other
    may have.  Most texts around a common passage have too little left there to meet at all.
    """
    part = similarity / (1 + similarity)
    size, step = F.col("size"), lambda size: F.floor(F.log(size) / F.log(F.lit(SIZE_STEP)))
    most, least = F.col("rest") / part - size + 1e-6, similarity * size - 1e-6
    steps = lambda first, last: F.explode(F.sequence(step(first), step(last)))
    a = rare.where(most >= size).select("*", step(size).alias("step_a"), steps(size, most).alias("step_b"))
    b = rare.where(most >= least).select("*", steps(least, F.least(size, most)).alias("step_a"), step(size).alias("step_b"))
    side = lambda rows, name: rows.select(
        "cell", "step_a", "step_b", *(F.col(c).alias(f"{c}_{name}") for c in ("key", "component", "size", "rest"))
    )
    return side(a, "a"), side(b, "b")


def pairs_by_rare_cells(texts: DataFrame, cells: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``a``, ``b`` of ``texts`` (``key``, ``component``) that may be similar and are in different components.

    With the cells of each text put in one common order, two texts that share most cells share
    one of the first few.  The order starts with the cells that the fewest texts have, so that
    texts around a common passage do not meet.  No pair that is similar enough is left out.
    """

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 500):
            parts = [np.frombuffer(x, np.uint32) for x in batch["cells"].to_pylist()]
            row = pa.array(np.repeat(np.arange(len(parts)), [len(x) for x in parts]))
            cell = pa.array(np.concatenate(parts).astype(np.int64))
            yield pa.record_batch({"key": batch["key"].take(row), "component": batch["component"].take(row), "cell": cell})

    single = texts.join(cells, "key").select("key", "component", "cells").mapInArrow(unpack, "key string, component string, cell long")
    single = saved(single, "single-cells")
    ordered = single.join(single.groupBy("cell").agg(F.count("*").alias("texts")), "cell").groupBy("key", "component").agg(
        F.array_sort(F.collect_list(F.struct("texts", "cell"))).alias("cells")
    )
    size = F.size("cells")
    first = F.slice("cells", F.lit(1), (size - F.ceil(similarity * size - 1e-9) + 1).cast("int"))
    rare = ordered.select("key", "component", size.alias("size"), F.posexplode(first).alias("at", "cell")).where("cell.texts > 1")
    rare = saved(rare.select("key", "component", "cell.cell", "size", (F.col("size") - F.col("at")).alias("rest")), "rare-cells")

    a, b = by_sizes(rare, similarity)
    meeting = ["cell", "step_a", "step_b"]
    # Components meet first, so that the many texts of one component are not set against each other.
    met = a.select(*meeting, "component_a").distinct().join(b.select(*meeting, "component_b").distinct(), meeting)
    pairs = met.where("component_a <> component_b").join(a, [*meeting, "component_a"]).join(b, [*meeting, "component_b"])
    needed = (F.col("size_a") + F.col("size_b")) * (similarity / (1 + similarity)) - 1e-9
    pairs = pairs.where((F.col("size_a") <= F.col("size_b")) & (F.least("rest_a", "rest_b") >= needed))
    return pairs.select(F.least("key_a", "key_b").alias("a"), F.greatest("key_a", "key_b").alias("b")).distinct()


def link_texts(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``node`` and ``component`` of every text that is a near-copy of a different text, as text keys (see ``text_key``).

    Two texts of a band need no comparison if links already join them.  So the texts of a
    large band are first compared with one of them alone: the one that shares most bands with
    other texts, as the original does of which the others are copies.  Where that does not
    join the whole band, its texts are compared by their rarest cells (see
    ``pairs_by_rare_cells``), which leaves no near-copy out.  Neither many copies of one text
    nor many texts around a common passage thus make a comparison for each pair.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, SIGNED):
            sizes, keys = band_keys(batch["text"])
            ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
            yield pa.record_batch({"key": batch["key"], "bands": pa.ListArray.from_arrays(ends, pa.array(keys))})

    signed = docs.select(text_key().alias("key"), "text").mapInArrow(sign, "key string, bands array<long>")
    in_bands = saved(signed.select("key", F.explode("bands").alias("band")).distinct(), "bands")
    shared = in_bands.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members = saved(in_bands.join(shared, "band"), "shared-bands")
    company = members.groupBy("key").agg(F.sum("size").alias("company"))
    members = members.drop("size").join(company, "key")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 500):
            counts, shingles = shingles_of(batch["text"])
            cells = np.split(cells_of(counts, shingles), np.cumsum(counts)[:-1])
            # 32 bits tell the cells of two texts apart well enough to compare them.
            packed = [np.unique((x >> np.uint64(32)).astype(np.uint32)).tobytes() for x in cells]
            yield pa.record_batch({"key": batch["key"], "cells": pa.array(packed, pa.binary())})

    candidates = members.select("key").distinct()
    texts = docs.select(text_key().alias("key"), "text").join(candidates, "key", "left_semi").dropDuplicates(["key"])
    cells = saved(texts.mapInArrow(cut, "key string, cells binary"), "cells")

    bands = members.groupBy("band").agg(F.count("*").alias("n"), F.max(F.struct("company", "key")).alias("best"))
    members = members.join(bands, "band").select("band", "key", F.col("best.key").alias("first"), (F.col("n") <= SMALL_BAND).alias("small"))
    members = saved(members, "band-members")
    every = members.where("small").join(members.select("band", F.col("key").alias("other")), "band").where("key < other")
    first = members.where("not small and key <> first").withColumnRenamed("first", "other")
    pairs = every.select("key", "other").union(first.select("key", "other"))
    pairs = pairs.select(F.least("key", "other").alias("a"), F.greatest("key", "other").alias("b")).distinct()
    components = saved(connected_components(similar_pairs(pairs, cells, similarity)), "components")

    large = members.where("not small").join(components.withColumnRenamed("node", "key"), "key", "left")
    large = large.select("band", "key", F.coalesce("component", "key").alias("component"))
    apart = large.groupBy("band").agg((F.min("component") != F.max("component")).alias("apart")).where("apart")
    left = saved(large.join(apart, "band", "left_semi").select("key", "component").distinct(), "open-texts")
    if left.isEmpty():
        return components
    found = similar_pairs(pairs_by_rare_cells(left, cells, similarity), cells, similarity)
    return saved(connected_components(components.toDF("a", "b").union(found)), "components")


def text_key():
    """Column that only equal texts share."""
    return F.md5(F.coalesce("text", F.lit("")))


def near_copy_groups(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id``, ``group_id`` and ``kept`` for every row of ``docs``.

    Exact copies, and texts whose shingles have a weighted Jaccard similarity of at least
    ``similarity``, are in one group, and so are the copies of copies.  ``group_id`` is the
    smallest ``doc_id`` of the group, and ``kept`` marks one row of each group, which has it.

    Texts without words, null ones included, are exact copies of each other only if they are
    equal; a null text counts as empty.  A null ``doc_id`` is taken only where a group has no
    other.  Repeated rows are copies, so one of them stays.  An empty table gives an empty
    result.  Columns other than ``doc_id`` and ``text`` are not read.
    """
    groups = grouped(docs.select("doc_id", "text"), similarity)
    return groups.select("doc_id", "group_id", "kept")


def grouped(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with ``group_id`` and ``kept``; see ``near_copy_groups``."""
    rows = saved(
        docs.select(F.col("doc_id"), text_key().alias("node"), F.monotonically_increasing_id().alias("row")), "text-keys"
    )
    components = link_texts(docs, similarity)
    rows = rows.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "node", "row")).alias("first")
    groups = rows.groupBy("component").agg(first)
    return rows.join(groups, "component").select(
        "doc_id", "node", F.col("first.doc_id").alias("group_id"), (F.col("row") == F.col("first.row")).alias("kept")
    )


def without_near_copies(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The rows of ``docs``, all columns included, that ``near_copy_groups`` keeps."""
    kept = saved(grouped(docs, similarity), "kept-texts")
    repeated = kept.groupBy("doc_id", "node").count().where("count > 1")
    kept = kept.where("kept").select(F.col("node").alias("_text_key"), F.col("doc_id").alias("_id"))
    one = docs.withColumn("_text_key", text_key())
    one = one.join(kept, (one["_text_key"] == kept["_text_key"]) & one["doc_id"].eqNullSafe(kept["_id"]), "left_semi")
    if not repeated.isEmpty():  # a row that occurs again has the same id and text
        one = one.dropDuplicates(["doc_id", "_text_key"])
    return one.drop("_text_key")


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of exact and near-copies among all ``documents``."""
    return near_copy_groups(read_table(spark, root, "documents"))
