import numpy as np
import pytest
from pyspark.sql import functions as F
from churnkit.operators.features import ENCODED_FEATURES


def newton_logistic(x, y, w, c=1.0, iters=60):
    n, k = x.shape
    xa = np.hstack([x, np.ones((n, 1))])
    beta = np.zeros(k + 1)
    pen = np.eye(k + 1) / c
    pen[k, k] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-xa @ beta))
        grad = xa.T @ (w * (p - y)) + pen @ beta
        hess = xa.T @ (xa * (w * p * (1 - p))[:, None]) + pen
        beta -= np.linalg.solve(hess, grad)
    return beta


def test_logistic_is_optimal_on_customer_rows(spark, sf001):
    """At the optimum the slope of the penalised loss is 0 in every direction."""
    from churnkit.plans import model_jobs

    train = model_jobs.weighted_training_rows(spark, sf001).toPandas()
    model = model_jobs.trained_logistic(spark, sf001)
    x, y, w = train[ENCODED_FEATURES].to_numpy(float), train["Exited"].to_numpy(), train["weight"].to_numpy()
    beta = np.array(model.coefficients)
    off = w * (1 / (1 + np.exp(-(x @ beta + model.intercept))) - y)
    slope = np.append((x.T @ off + beta) / x.std(axis=0), off.sum())
    assert np.abs(slope).max() < 1e-6 * len(x)
    assert model == model_jobs.trained_logistic(spark, sf001)  # read back


def test_forest_importances_rank_all_features(spark, sf0001):
    from churnkit.operators.features import ENCODED_FEATURES
    from churnkit.plans import model_jobs

    rows = model_jobs.forest_feature_importance(spark, sf0001).orderBy("rank_no").collect()
    assert sorted(r.feature for r in rows) == sorted(ENCODED_FEATURES)
    assert [r.rank_no for r in rows] == list(range(1, len(ENCODED_FEATURES) + 1))
    assert abs(sum(r.importance for r in rows) - 1.0) < 1e-9
    assert all(a.importance >= b.importance for a, b in zip(rows, rows[1:]))


def test_select_features_quarantines_rows_with_nulls(spark, sf001, tmp_path):
    from churnkit.plans import model_jobs

    kept = model_jobs.kept_rows(spark, sf001)
    model = model_jobs.write_model_rows(kept, str(tmp_path / "rows"))
    rest = spark.read.parquet(str(tmp_path / "rows")).where(F.col("status") == "null_feature")
    assert model.count() + rest.count() == kept.count() and rest.count() > 0
    assert model.select(*kept.columns).exceptAll(model_jobs.fx.model_rows(kept)).isEmpty()


def test_preview_starts_after_the_last_test_row(spark, sf0001):
    import hashlib
    import math

    from churnkit.plans import model_jobs

    keys = [r.CustomerId for r in model_jobs.model_rows(spark, sf0001).select("CustomerId").collect()]
    order = sorted(keys, key=lambda k: (hashlib.md5(f"42:{k}".encode()).hexdigest(), k))
    n_test = math.ceil(len(keys) / 5)
    assert [r.CustomerId for r in model_jobs.preview_training_rows(spark, sf0001).collect()] == order[n_test:n_test + 5]


def test_scores_come_from_rows_written_once(spark, sf0001):
    """A job prepares the customer table once, not again for each pass over its rows."""
    from churnkit.plans import model_jobs

    scored = model_jobs.logistic_score(spark, sf0001)
    assert scored.inputFiles() and not any("bank_customers" in file for file in scored.inputFiles())


def test_encoded_customers_are_the_loaded_rows_from_one_shuffle(spark, tmp_path):
    """Made-up customers: a copy, a key that two rows share, a null key, a long name, a missing feature and an unknown outcome."""
    from churnkit.operators import features as fx
    from churnkit.plans import model_jobs

    rows = [(1, 10), (1, 10), (2, 20), (3, 20), (4, None), (5, 50), (6, 60), (7, 70), (8, 80)]
    number, key = F.col("RowNumber"), F.col("CustomerId")
    raw = spark.createDataFrame(rows, "RowNumber long, CustomerId long").select(
        number, key, F.when(number == 5, F.repeat(F.lit("x"), F.lit(51))).otherwise("Xu").alias("Surname"), (600 + number).cast("int").alias("CreditScore"),
        F.lit("Spain").alias("Geography"), F.lit("Male").alias("Gender"), F.when(number != 6, 40).alias("Age"), F.lit(3).alias("Tenure"),
        F.lit("12.50").cast("decimal(20,2)").alias("Balance"), *[F.lit(1).alias(name) for name in ("NumOfProducts", "HasCrCard", "IsActiveMember")],
        F.lit("9.99").cast("decimal(20,2)").alias("EstimatedSalary"), F.when(number != 7, 1).alias("Exited"),
    )
    raw.write.parquet(str(tmp_path / "bank_customers.parquet"))
    found = model_jobs.encoded_customers(spark, str(tmp_path))
    assert sorted((row.CustomerId, row.Exited) for row in found.collect()) == [(10, 1), (70, None), (80, 1)]
    labelled = found.where("Exited IS NOT NULL")
    assert sorted(labelled.collect()) == sorted(fx.encode(model_jobs.model_rows(spark, str(tmp_path))).collect())
    plan = found._jdf.queryExecution().sparkPlan().toString() + found._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "SortAggregate" not in plan
    split = model_jobs.encoded_rows(spark, str(tmp_path))
    assert sorted(row.split for row in split.collect()) == ["test", "train"]
