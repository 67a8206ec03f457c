"""Exact search for the k best-scoring vectors of each query, by selection on score histograms.

Scores are integers.  Every candidate is scored against every query, in blocks.  What leaves
a task is a histogram of its scores for each query.  The summed histograms tell in which bin
the k-th best score of a query lies; the next pass counts finer bins within that one, until a
bin is a single score.  A last pass keeps what reaches that score, and equal scores go to the
smaller ids.  So no pass sends more than a few numbers for each query and task, however many
candidates have equal scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnkit.llm.words import saved, shipped
from churnkit.sources.tables import read_table

#: Vector components are multiplied by this and rounded down to integers.
SCALE = 256
#: Bins of each histogram.
BINS = 256
#: Queries that are answered together. Their vectors and histograms are what a task holds.
QUERY_BLOCK = 4_096
#: Candidates that a task scores at once.
CANDIDATE_BLOCK = 1_024
#: Greatest size of a component and of a score. What lies beyond counts as this.
LARGEST = 2**61


def integer_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``v``, the components times ``scale`` rounded down, of the vectors that can be scored.

    Left out are null ids and vectors, and vectors with a null or non-finite component.  Of
    several vectors with one id the smallest in array order counts.
    """
    end = F.lit(float(LARGEST))
    v = F.transform("embedding", lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, end), -end)))
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return (
        vectors.where(F.col("vec_id").isNotNull() & F.coalesce(usable, F.lit(False)))
        .select(F.col("vec_id").cast("long"), v.alias("v"))
        .groupBy("vec_id").agg(F.min("v").alias("v"))
    )


def as_matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` components; missing ones count as zero, and more than ``width`` score nothing."""
    sizes = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if (sizes == width).all():
        return flat.reshape(-1, width)
    matrix = np.zeros((len(sizes), width))
    at = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    matrix[np.repeat(np.arange(len(sizes)), sizes)[at < width], at[at < width]] = flat[at < width]
    return matrix


def scores(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products of integer vectors, one row per query, exact up to ``LARGEST``."""
    size = lambda vectors: np.abs(vectors).max(axis=1, initial=0)
    own, other, width = size(queries), size(candidates), queries.shape[1]
    largest = own.max(initial=0) * other.max(initial=0) * width
    if largest < 2**53:
        return (queries @ candidates.T).astype(np.int64)
    found = queries.astype(np.int64) @ candidates.astype(np.int64).T
    if largest >= LARGEST:  # some may not fit: those vectors are scored by integers of any size
        exact = lambda q, c: np.clip(q.astype(np.int64).astype(object) @ c.astype(np.int64).astype(object).T, -LARGEST, LARGEST).astype(np.int64)
        wide, far = other * own.max() * width >= LARGEST, own * other.max() * width >= LARGEST
        if wide.sum() * len(queries) <= far.sum() * len(candidates):
            found[:, wide] = exact(queries, candidates[wide])
        else:
            found[far] = exact(queries[far], candidates)
    return found


def _scored(batches: Iterator[pa.RecordBatch], ids: np.ndarray, queries: np.ndarray) -> Iterator[tuple]:
    """Candidate ids and the scores against all queries, block by block; a query's own row scores nothing."""
    for batch in batches:
        for at in range(0, batch.num_rows, CANDIDATE_BLOCK):
            block = batch.slice(at, CANDIDATE_BLOCK)
            own = block["vec_id"].to_numpy()
            yield own, scores(queries, as_matrix(block["v"], queries.shape[1])), ids[:, None] != own


def search_block(candidates: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    """``query_id``, ``vec_id`` and ``score`` of at least the ``k`` best candidates of each query, and few others."""
    spark = candidates.sparkSession
    n = len(ids)
    # No score is greater than the sum of a query's components times the largest component of all.
    largest = candidates.agg(F.max(F.aggregate("v", F.lit(0).cast("long"), lambda a, x: F.greatest(a, F.abs(x))))).first()[0]
    reach = min(LARGEST, int(np.abs(queries).sum(axis=1).max(initial=0)) * int(largest or 0))
    low, span = np.full(n, -reach, np.int64), 2 * reach + 1
    width = -(-span // BINS)
    above = np.zeros(n, np.int64)  # candidates that score beyond the range in question
    while True:
        state = shipped(spark, (ids, queries, low, span, width))

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids, queries, low, span, width = state.value
            total = np.zeros(len(ids) * BINS, np.int64)
            rows = np.arange(len(ids))[:, None] * BINS
            for _, score, other in _scored(batches, ids, queries):
                beyond = score - low[:, None]
                inside = other & (beyond >= 0) & (beyond < span)
                total += np.bincount((rows + beyond // width)[inside], minlength=len(total))
            filled = np.flatnonzero(total)
            yield pa.record_batch({"cell": pa.array(filled), "n": pa.array(total[filled])})

        cells = candidates.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
        histogram = np.zeros(n * BINS, np.int64)
        histogram[cells["cell"].to_numpy()] = cells["n"].to_numpy()
        # From the best bin down: the first in which the count reaches k, or the lowest of all.
        reached = above[:, None] + np.cumsum(histogram.reshape(n, BINS)[:, ::-1], axis=1)
        found = np.where((reached >= k).any(axis=1), (reached >= k).argmax(axis=1), BINS - 1)
        above = np.where(found > 0, reached[np.arange(n), found - 1], above)
        low = low + (BINS - 1 - found) * width
        if width == 1:
            break
        span, width = width, -(-width // BINS)
    threshold = shipped(spark, (ids, queries, low))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        ids, queries, low = threshold.value
        best = pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)
        for own, score, other in _scored(batches, ids, queries):
            row, column = np.nonzero(other & (score >= low[:, None]))
            found = pd.DataFrame({"query_id": ids[row], "vec_id": own[column], "score": score[row, column]})
            # Only ties can be more than k; a task keeps those with the smallest ids.
            best = pd.concat([best, found]).sort_values(["score", "vec_id"], ascending=[False, True])
            best = best.groupby("query_id").head(k)
        yield pa.RecordBatch.from_pandas(best, preserve_index=False)

    return candidates.mapInArrow(keep, "query_id long, vec_id long, score long")


def top_k(vectors: DataFrame, is_query, k: int, scale: int = SCALE) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` best candidates of each query.

    Queries are the rows of ``vectors`` (``vec_id``, ``embedding``) for which the column
    ``is_query`` holds.  Candidates are all rows but the query's own.  The score is the inner
    product of the integer vectors, and equal scores rank by the smaller ``vec_id``.

    Vectors that ``integer_vectors`` leaves out take no part.  Repeated rows count once.
    Components that only the longer of two vectors has do not score.  A query with fewer than
    ``k`` candidates gets them all.  An empty table gives an empty result.  Other columns are
    not read.
    """
    spark = vectors.sparkSession
    usable = saved(integer_vectors(vectors, scale), "integer-vectors")
    queries = usable.where(is_query)
    # Cut the queries into blocks of consecutive ids, by ids that are sought for every block's end.
    n = queries.count()
    parts = -(-n // (QUERY_BLOCK // 2))
    ends = queries.approxQuantile("vec_id", [p / parts for p in range(1, parts)], 0.1 / parts) if parts > 1 else []
    bounds = [None, *sorted({int(end) for end in ends}), None]
    found = spark.createDataFrame([], "query_id long, vec_id long, score long")
    for low, high in zip(bounds, bounds[1:], strict=False):
        block = queries
        block = block.where(F.col("vec_id") > low) if low is not None else block
        block = (block.where(F.col("vec_id") <= high) if high is not None else block).toArrow().combine_chunks()
        if block.num_rows:
            column = block["v"].combine_chunks()
            width = int(np.diff(column.offsets.to_numpy()).max())
            found = found.union(search_block(usable, block["vec_id"].to_numpy(), as_matrix(column, width), k))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 5 best-scoring other vectors of every fiftieth row of ``embeddings``."""
    return top_k(read_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0, 5)
