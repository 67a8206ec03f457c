"""Jobs over the customer table: load, churn rates and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.operators import cleaning, effects, profile, segments
from churnkit.sources import customers
from churnkit.sources.tables import new_output_dir, read_table

CUSTOMERS = "bank_customers"
SEGMENTS = ["Gender", "Geography", "IsActiveMember", "NumOfProducts"]


def customer_rows(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """The customer export with copies collapsed: one row per RowNumber, with all or the named columns."""
    return customers.distinct_rows(customers.conform(read_table(spark, root, CUSTOMERS)), columns)


def customer_table_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the export into the typed table; quarantine rejected rows with a reason.

    Rows are classified once and written in one pass to ``rows`` under a fresh
    folder of the storage root, partitioned by ``status``: ``status=kept`` is
    the typed customer table and ``status=rejected`` the quarantine, each row
    with its ``reject_reason``.  Returns the written typed table, read back
    through partition pruning.
    """
    out = new_output_dir(spark, "customer_table_load")
    classified = customers.classify_rows(read_table(spark, root, CUSTOMERS))
    status = F.when(F.col("reject_reason").isNull(), "kept").otherwise("rejected")
    classified.withColumn("status", status).write.partitionBy("status").mode("overwrite").parquet(f"{out}/rows")
    return spark.read.parquet(f"{out}/rows").where(F.col("status") == "kept").select(*customers.CUSTOMER_COLUMNS)


def customer_table_clean(spark: SparkSession, root: str) -> DataFrame:
    """Clean the loaded customer table; write it and a log of every changed value."""
    out = new_output_dir(spark, "customer_table_clean")
    cleaned = cleaning.clean(customers.kept_customers(read_table(spark, root, CUSTOMERS)))
    cleaned.write.parquet(f"{out}/rows")
    written = spark.read.schema(cleaned.schema).parquet(f"{out}/rows")
    cleaning.change_log(written).write.parquet(f"{out}/changes")
    return written.drop("changes")


def churn_driver_effects(spark: SparkSession, root: str) -> DataFrame:
    """Rank all customer features by how strongly they relate to churn."""
    numbers = ["CreditScore", "Age", "Tenure", "Balance", "EstimatedSalary"]
    categories = ["Geography", "Gender", "NumOfProducts", "HasCrCard", "IsActiveMember"]
    rows = customer_rows(spark, root, *numbers, *categories, customers.LABEL)
    return effects.driver_effects(rows, numbers, categories)


def customer_rejects(spark: SparkSession, table_dir: str) -> DataFrame:
    """The quarantine written by ``customer_table_load`` into ``table_dir``."""
    return spark.read.parquet(f"{table_dir}/rows").where(F.col("status") == "rejected").select(
        "RowNumber", F.col("reject_reason").alias("reason"), *customers.CUSTOMER_COLUMNS[1:]
    )


def churn_overall(spark: SparkSession, root: str) -> DataFrame:
    return segments.churn_rate(customer_rows(spark, root))


def churn_by_gender(spark: SparkSession, root: str) -> DataFrame:
    return segments.churn_rate(customer_rows(spark, root, "Gender", "Exited"), ["Gender"])


def churn_by_geography(spark: SparkSession, root: str) -> DataFrame:
    return segments.churn_rate(customer_rows(spark, root, "Geography", "Exited"), ["Geography"])


def churn_by_activity(spark: SparkSession, root: str) -> DataFrame:
    return segments.churn_rate(customer_rows(spark, root), ["IsActiveMember"])


def churn_by_products(spark: SparkSession, root: str) -> DataFrame:
    return segments.churn_by_products(customer_rows(spark, root))


def churn_by_age_band(spark: SparkSession, root: str) -> DataFrame:
    """Churn rate columns per ten-year age band (``age_band`` is its lowest age), youngest first.

    Age is the strongest single driver in the fitted models; the bands show
    where along the age range the risk rises.
    """
    rows = customer_rows(spark, root).withColumn("age_band", (F.floor(F.col("Age") / 10) * 10).cast("int"))
    return segments.churn_rate(rows, ["age_band"]).orderBy(F.col("age_band").asc_nulls_first())


def churn_by_tenure(spark: SparkSession, root: str) -> DataFrame:
    """Churn rate columns per whole year of tenure, shortest first."""
    return segments.churn_rate(customer_rows(spark, root), ["Tenure"]).orderBy(F.col("Tenure").asc_nulls_first())


def balance_by_outcome(spark: SparkSession, root: str) -> DataFrame:
    return segments.balance_by_outcome(customer_rows(spark, root))


def balance_share(spark: SparkSession, root: str) -> DataFrame:
    return segments.balance_share(customer_rows(spark, root))


def credit_score_moments(spark: SparkSession, root: str) -> DataFrame:
    return segments.credit_score_moments(customer_rows(spark, root))


def segment_rate_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Rate ratios of the analysis's two comparisons: activity against active
    members and country against France."""
    rows = customer_rows(spark, root, "IsActiveMember", "Geography", "Exited")
    return segments.segment_rate_ratio(rows, "IsActiveMember", 1).unionByName(
        segments.segment_rate_ratio(rows, "Geography", "France")
    )


def segment_rates_all(spark: SparkSession, root: str) -> DataFrame:
    return segments.segment_rates(customer_rows(spark, root, *SEGMENTS, "Exited"))


def churn_rate_cube(spark: SparkSession, root: str) -> DataFrame:
    return segments.churn_rate_cube(customer_rows(spark, root, *SEGMENTS, "Exited"))


def churn_analysis_report(spark: SparkSession, root: str) -> DataFrame:
    return segments.churn_analysis_report(customer_rows(spark, root, *SEGMENTS, "Balance", "CreditScore", "Exited"))


def class_counts(spark: SparkSession, root: str) -> DataFrame:
    return profile.class_counts(customer_rows(spark, root))


def schema_profile(spark: SparkSession, root: str) -> DataFrame:
    return profile.schema_profile(read_table(spark, root, CUSTOMERS))


def preview_rows(spark: SparkSession, root: str) -> DataFrame:
    return profile.preview_rows(customers.conform(read_table(spark, root, CUSTOMERS)))


def validation_report(spark: SparkSession, root: str) -> DataFrame:
    return profile.validation_report(customers.conform(read_table(spark, root, CUSTOMERS)))


def customer_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return profile.customer_key_conflicts(customer_rows(spark, root))


def approx_balance_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return profile.approx_quantiles_by(customer_rows(spark, root), "Exited", "Balance")
