"""Modelling jobs: feature preparation, the split, both models and their reviews.

Fitted models are saved under the storage root, keyed by the settings and a
fingerprint of the training rows, so that the scoring jobs reuse the forest
that the fitting job trained instead of training it again.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from churnkit.operators import evaluation as ev
from churnkit.operators import features as fx
from churnkit.operators import models
from churnkit.operators.forest import ForestModel
from churnkit.operators.logistic import LogisticModel, fit_logistic
from churnkit.plans.customer_jobs import CUSTOMERS
from churnkit.sources import customers
from churnkit.sources.snapshots import read_parquet_or_none
from churnkit.sources.tables import new_output_dir, read_table, storage_root

_LOADED: dict[str, object] = {}


def kept_rows(spark: SparkSession, root: str) -> DataFrame:
    return customers.kept_customers(read_table(spark, root, CUSTOMERS))


def model_rows(spark: SparkSession, root: str) -> DataFrame:
    return fx.model_rows(kept_rows(spark, root))


def split_rows(spark: SparkSession, root: str) -> DataFrame:
    """Model rows, all columns, with their ``split``."""
    return fx.assign_split(model_rows(spark, root))


def write_model_rows(kept: DataFrame, out_dir: str) -> DataFrame:
    """Write the loaded rows once, by ``status``; return the model rows as written.

    ``status=model`` holds the rows that models can use, ``status=null_feature`` the quarantine
    of those that lack a feature or the label.
    """
    status = F.when(fx.model_row_filter(), "model").otherwise("null_feature")
    kept.withColumn("status", status).write.partitionBy("status").parquet(out_dir)
    schema = StructType([*kept.schema.fields, StructField("status", StringType())])
    return kept.sparkSession.read.schema(schema).parquet(out_dir).where(F.col("status") == "model")


def select_features(spark: SparkSession, root: str) -> DataFrame:
    """The key, features and label of the model rows; rows lacking one are quarantined."""
    return fx.select_features(write_model_rows(kept_rows(spark, root), new_output_dir(spark, "select_features")))


def one_hot_encode(spark: SparkSession, root: str) -> DataFrame:
    return fx.one_hot_encode(model_rows(spark, root))


def truncate_to_int(spark: SparkSession, root: str) -> DataFrame:
    return fx.encode(model_rows(spark, root))


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    return split_rows(spark, root).select(fx.KEY, "split")


def preview_training_rows(spark: SparkSession, root: str) -> DataFrame:
    """The first five encoded training rows in the order of the split, without their outcome."""
    train = split_rows(spark, root).where(F.col("split") == "train")
    first = train.orderBy(fx.split_hash(), fx.KEY).limit(5)
    return fx.encode(first).select(fx.KEY, *fx.ENCODED_FEATURES)


def split_shapes(spark: SparkSession, root: str) -> DataFrame:
    return fx.split_shapes(split_rows(spark, root))


def encoded_customers(spark: SparkSession, root: str) -> DataFrame:
    """The encoded features of all loaded rows that have them, with a null label where the outcome is unknown."""
    raw = customers.conform(read_table(spark, root, CUSTOMERS))
    usable = fx.has_features() & ~customers.has_long_text()
    rows = fx.encode(raw.withColumn("usable", usable), keep=["RowNumber", "usable"])
    return customers.unshared_rows(rows).where("usable").select(fx.KEY, *fx.ENCODED_FEATURES, customers.LABEL)


def encoded_rows(spark: SparkSession, root: str, encoded: DataFrame | None = None) -> DataFrame:
    """Encoded model rows with their ``split``, written once for all the passes that a job makes over them.

    They are taken from ``encoded`` customers where a job has written them already.
    """
    path = new_output_dir(spark, "encoded_rows")
    if encoded is None:
        encoded_customers(spark, root).where(F.col(customers.LABEL).isNotNull()).write.parquet(f"{path}/rows")
        encoded = spark.read.parquet(f"{path}/rows")
    fx.assign_split(encoded.where(F.col(customers.LABEL).isNotNull())).write.parquet(f"{path}/split")
    return spark.read.parquet(f"{path}/split")


def weighted(encoded: DataFrame) -> DataFrame:
    """The training rows among encoded rows, with class weights."""
    return fx.balanced_weights(encoded.where(F.col("split") == "train"))


def weighted_training_rows(spark: SparkSession, root: str) -> DataFrame:
    return weighted(fx.encode(split_rows(spark, root), keep=["split"]))


def balanced_weights(spark: SparkSession, root: str) -> DataFrame:
    return weighted_training_rows(spark, root).select(fx.KEY, customers.LABEL, "weight")


def test_rows(spark: SparkSession, root: str, encoded: DataFrame | None = None) -> DataFrame:
    """Assembled test rows, of the ``encoded`` rows where a job has them already."""
    rows = fx.encode(split_rows(spark, root), keep=["split"]) if encoded is None else encoded
    return models.assemble(rows.where(F.col("split") == "test"))


def _fingerprint(rows: DataFrame, weight_col: str | None) -> str:
    cols = [fx.KEY, customers.LABEL, *fx.ENCODED_FEATURES] + ([weight_col] if weight_col else [])
    n, h = rows.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*cols) % F.lit(1 << 40))).first()
    return f"{n}-{h}"


def saved_fit(estimator, train: DataFrame, folder: str, loader):
    """The model that ``estimator`` fits on ``train``, loaded from ``folder`` where it was saved before.

    Models are told apart by all settings of the estimator and by the training rows.
    """
    settings = sorted((param.name, str(value)) for param, value in estimator.extractParamMap().items())
    weight_col = estimator.getWeightCol() if estimator.isSet("weightCol") else None
    key = hashlib.sha1(f"{settings}|{_fingerprint(train, weight_col)}".encode()).hexdigest()[:20]
    path = f"{folder}/{type(estimator).__name__}-{key}"
    if path not in _LOADED:
        if read_parquet_or_none(train.sparkSession, f"{path}/saved") is None:
            model = estimator.fit(train)
            model.write().overwrite().save(f"{path}/model")
            # Written last, so a model is only loaded once it is complete.
            train.sparkSession.createDataFrame(settings, "name string, value string").write.mode("overwrite").parquet(f"{path}/saved")
        else:
            model = loader.load(f"{path}/model")
        _LOADED[path] = model
    return _LOADED[path]


def _models_folder(spark: SparkSession) -> str:
    return f"{storage_root(spark)}/models"


def trained_logistic(spark: SparkSession, root: str, balanced: bool = True, encoded: DataFrame | None = None) -> LogisticModel:
    """The logistic regression on the training rows, read back where it was saved before."""
    weight_col = "weight" if balanced else None
    train = weighted(encoded_rows(spark, root) if encoded is None else encoded).persist()
    try:
        path = f"{_models_folder(spark)}/LogisticModel-{_fingerprint(train, weight_col)}-{weight_col}"
        saved = read_parquet_or_none(spark, path)
        if saved is None:
            models.coefficients(spark, fit_logistic(train, weight_col)).write.mode("overwrite").parquet(path)
            saved = spark.read.parquet(path)
    finally:
        train.unpersist()
    values = {row.feature: row.coefficient for row in saved.collect()}
    return LogisticModel(tuple(fx.ENCODED_FEATURES), tuple(values[f] for f in fx.ENCODED_FEATURES), values["intercept"])


def trained_forest(spark: SparkSession, root: str, encoded: DataFrame | None = None) -> ForestModel:
    train = models.assemble(weighted(encoded_rows(spark, root) if encoded is None else encoded))
    return saved_fit(models.forest(), train, _models_folder(spark), ForestModel)


def logistic_fit(spark: SparkSession, root: str) -> DataFrame:
    return models.coefficients(spark, trained_logistic(spark, root))


def logistic_score(spark: SparkSession, root: str) -> DataFrame:
    encoded = encoded_rows(spark, root)
    return models.score(trained_logistic(spark, root, encoded=encoded), test_rows(spark, root, encoded))


def coefficient_ranking(spark: SparkSession, root: str) -> DataFrame:
    return models.rank_coefficients(logistic_fit(spark, root))


def weighting_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Test-set reports of the logistic model with and without class weights."""
    encoded = encoded_rows(spark, root)
    test = test_rows(spark, root, encoded)
    reports = []
    for variant, balanced in (("balanced", True), ("unweighted", False)):
        scored = models.score(trained_logistic(spark, root, balanced, encoded), test)
        counts = ev.confusion_counts(scored.withColumn("variant", F.lit(variant)), ["variant"], customers.LABEL, F.col("prediction"))
        reports.append(ev.report(counts, ["variant"]))
    return reports[0].unionByName(reports[1])


def forest_fit(spark: SparkSession, root: str) -> DataFrame:
    """Train (or reuse) the saved forest and report its shape and training recall."""
    encoded = encoded_rows(spark, root)
    forest = trained_forest(spark, root, encoded)
    train = models.assemble(weighted(encoded))
    scored = models.score(forest, train)
    return scored.agg(
        F.lit(forest.getNumTrees).alias("n_trees"),
        F.count(F.lit(1)).alias("n_train_rows"),
        F.lit(forest.numFeatures).alias("n_features"),
        F.lit(int(forest.getFeatureSubsetStrategy())).alias("features_per_split"),
        (F.count_if((F.col(customers.LABEL) == 1) & (F.col("probability") >= 0.5)) / F.count_if(F.col(customers.LABEL) == 1)).alias("train_churn_recall"),
    )


def forest_feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """The trained forest's feature importances, ranked, to explain the final model."""
    return models.ranked_importances(spark, trained_forest(spark, root))


def forest_score(spark: SparkSession, root: str) -> DataFrame:
    encoded = encoded_rows(spark, root)
    return models.score(trained_forest(spark, root, encoded), test_rows(spark, root, encoded))


#: Cutoffs reviewed for each model.
REVIEW_CUTOFFS = {"logistic": [0.3, 0.4, 0.5, 0.6], "forest": [0.3, 0.4, 0.5]}


def model_threshold_review(spark: SparkSession, root: str) -> DataFrame:
    """Reports of both models at their review cutoffs, and at the default rule (cutoff null)."""
    encoded = encoded_rows(spark, root)
    test = test_rows(spark, root, encoded)
    scored = models.score(trained_logistic(spark, root, encoded=encoded), test).withColumn("model", F.lit("logistic")).unionByName(
        models.score(trained_forest(spark, root, encoded), test).withColumn("model", F.lit("forest"))
    )
    cutoffs = spark.createDataFrame(
        [(m, float(t)) for m, ts in REVIEW_CUTOFFS.items() for t in ts] + [(m, None) for m in REVIEW_CUTOFFS],
        "model string, cutoff double",
    )
    rule = F.when(F.col("cutoff").isNull(), F.col("prediction")).otherwise((F.col("probability") >= F.col("cutoff")).cast("int"))
    # The cutoff table is a fixed handful of rows.
    rows = scored.join(F.broadcast(cutoffs), on="model", how="inner")
    counts = ev.confusion_counts(rows, ["model", "cutoff"], customers.LABEL, rule)
    return ev.report(counts, ["model", "cutoff"])


def churn_scoring_batch(spark: SparkSession, root: str) -> DataFrame:
    """Score customers whose outcome is unknown with the forest; flag 0.3 and above.

    Writes the scores under the storage root for the outreach team and returns them.
    """
    path = new_output_dir(spark, "encoded_customers")
    encoded_customers(spark, root).write.parquet(path)
    encoded = spark.read.parquet(path)
    pending = models.assemble(encoded.where(F.col(customers.LABEL).isNull()))
    scored = models.score(trained_forest(spark, root, encoded_rows(spark, root, encoded)), pending, keep=[fx.KEY]).select(
        fx.KEY, "probability", (F.col("probability") >= 0.3).cast("int").alias("flag")
    )
    path = new_output_dir(spark, "churn_scoring_batch")
    scored.write.parquet(path)
    return spark.read.parquet(path)
