import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnkit.llm import top_k as search

SCHEMA = "vec_id long, embedding array<double>, score string, rank int"


def by_hand(rows, k, every):
    vectors = {}
    for vec_id, v, *_ in rows:
        if vec_id is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            own = [math.floor(256 * x) for x in v]
            vectors[vec_id] = min(own, vectors.get(vec_id, own))
    for query in vectors:
        if query % every == 0:
            scored = [(-sum(map(int.__mul__, v, vectors[query])), i) for i, v in vectors.items() if i != query]
            for rank, (score, i) in enumerate(sorted(scored)[:k], 1):
                yield query, rank, i, -score


@pytest.mark.parametrize("size, k", [(400, 5), (4, 5), (1, 5), (150, 1)])
def test_equals_sorting_all_scores(spark, monkeypatch, size, k):
    monkeypatch.setattr(search, "QUERY_BLOCK", 16)
    rng = np.random.default_rng(size)
    rows = [(k, v.tolist(), "x", 1) for k, v in enumerate(rng.normal(size=(size, 6)).round(1))]
    rows += [(k, [0.5, -0.5, 1.0, 0.0, 0.0, 2.0], "x", 1) for k in range(1000, 1000 + size // 3)]  # many ties
    rows += [rows[0], (None, [1.0] * 6, "x", 1), (2000, None, "x", 1), (2001, [1.0, None], "x", 1), (2002, [math.nan] * 6, "x", 1),
             (2003, [math.inf] * 6, "x", 1), (2010, [0.0] * 6, "x", 1)]
    found = search.top_k(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0, k)
    assert sorted(map(tuple, found.collect())) == sorted(by_hand(rows, k, 5))


def test_large_components_and_other_lengths(spark):
    rows = [(0, [30000.7, -5.0], "", 0), (5, [200000.0, 1.5], "", 0), (6, [-1e7, 2e6], "", 0), (1, [29999.0, 1.0], "", 0), (2, [30001.0, 1.0, 9.0], "", 0), (3, [1.0], "", 0), (4, [], "", 0)]
    found = search.top_k(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0, 5)
    assert sorted(map(tuple, found.collect())) == sorted(by_hand(rows, 5, 5))


def test_scores_beyond_the_largest_count_as_the_largest(spark):
    rows = [(0, [1e12, 1.0], "", 0), (1, [1e12, 0.0], "", 0), (2, [-1e300, 0.0], "", 0), (3, [2.0, 3.0], "", 0), (5, [1.0, 1.0], "", 0)]
    found = sorted(map(tuple, search.top_k(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0, 5).collect()))
    assert found[:4] == [(0, 1, 1, search.LARGEST), (0, 2, 3, 256 * 10**12 * 512 + 256 * 768), (0, 3, 5, 256 * 10**12 * 256 + 256 * 256), (0, 4, 2, -search.LARGEST)]
    assert found[4:] == [(5, 1, 0, 256 * 10**12 * 256 + 256 * 256), (5, 2, 1, 256 * 10**12 * 256), (5, 3, 3, 256 * 512 + 256 * 768), (5, 4, 2, -search.LARGEST)]


def test_empty_table(spark):
    assert search.top_k(spark.createDataFrame([], SCHEMA), F.lit(True), 5).count() == 0
