"""Jobs over score deliveries: current scores, metrics per scorer, cutoffs and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.functions.exact import utc_month
from churnkit.operators import evaluation as ev
from churnkit.operators import scores
from churnkit.sources.tables import new_output_dir, read_table

SCORER = ["scorer"]
#: The scorer the outreach list uses, and the one charted against cutoffs.
FOREST_SCORER = "forest_v1"
LOGISTIC_SCORER = "logit_balanced"
#: Unit costs of a missed churner and of needless outreach used by the cost job.
MISS_COST = 5.0
ALARM_COST = 1.0


def deliveries(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "risk_scores")


def plans(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "cutoff_plans")


def current_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's latest valid score per scorer (the table upserts maintain)."""
    return scores.latest_scores(deliveries(spark, root))


def evaluation_rows(spark: SparkSession, root: str) -> DataFrame:
    return scores.evaluation_rows(deliveries(spark, root))


def _default_counts(spark: SparkSession, root: str) -> DataFrame:
    # The default rule: class 1 only above 0.5; exactly 0.5 is class 0.
    return ev.confusion_counts(evaluation_rows(spark, root), SCORER, "label", F.col("score") > 0.5)


def accuracy(spark: SparkSession, root: str) -> DataFrame:
    rows = evaluation_rows(spark, root)
    correct = (F.col("score") > 0.5).cast("int") == F.col("label")
    return rows.groupBy("scorer").agg(
        F.count(F.lit(1)).alias("n"), (F.count_if(correct) / F.count(F.lit(1))).alias("accuracy")
    )


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    return ev.confusion_long(_default_counts(spark, root), SCORER)


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    return ev.report(_default_counts(spark, root), SCORER)


def _scorer_counts(spark: SparkSession, root: str) -> DataFrame:
    return ev.score_counts(evaluation_rows(spark, root), SCORER)


def threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    cutoffs = scores.planned_cutoffs(plans(spark, root), "sweep")
    counts = ev.counts_at_cutoffs(_scorer_counts(spark, root), F.broadcast(cutoffs), SCORER)
    return ev.report(counts, ["scorer", "threshold"])


def operating_points(spark: SparkSession, root: str) -> DataFrame:
    cutoffs = scores.planned_cutoffs(plans(spark, root), "operating_point")
    c = ev.counts_at_cutoffs(_scorer_counts(spark, root), F.broadcast(cutoffs), SCORER)
    n = F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")

    def ratio(a, b):
        return F.when(b != 0, a / b).otherwise(F.lit(0.0))

    return c.select(
        "scorer",
        "threshold",
        n.alias("n"),
        (F.col("tp") + F.col("fp")).alias("flagged"),
        ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("churn_precision"),
        ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("churn_recall"),
        ratio(F.col("tp") + F.col("tn"), n).alias("accuracy"),
    )


def pr_curves_by_model(spark: SparkSession, root: str) -> DataFrame:
    return ev.pr_curve(_scorer_counts(spark, root), SCORER)


def pr_curve_of(spark: SparkSession, root: str, scorer: str) -> DataFrame:
    rows = evaluation_rows(spark, root).where(F.col("scorer") == scorer)
    return ev.pr_curve(ev.score_counts(rows, SCORER), SCORER).select("threshold", "precision", "recall")


def pr_curve(spark: SparkSession, root: str) -> DataFrame:
    """Exact precision-recall curve of the final (forest) scorer."""
    return pr_curve_of(spark, root, FOREST_SCORER)


def pr_by_threshold(spark: SparkSession, root: str) -> DataFrame:
    """Precision and recall against cutoff of the balanced logistic scorer, long form."""
    curve = pr_curve_of(spark, root, LOGISTIC_SCORER).where(F.col("threshold").isNotNull())
    return curve.unpivot("threshold", ["precision", "recall"], "metric", "value")


def precision_at_recall(spark: SparkSession, root: str) -> DataFrame:
    cum = ev.cumulative_counts(_scorer_counts(spark, root), SCORER)
    return ev.precision_at_recall(ev.pr_points(cum, SCORER, keep=["cum_pos", "total_pos"]), SCORER)


def roc_auc_by_scorer(spark: SparkSession, root: str) -> DataFrame:
    return ev.roc_auc(ev.cumulative_counts(_scorer_counts(spark, root), SCORER), SCORER)


def lift_by_decile(spark: SparkSession, root: str) -> DataFrame:
    """Per scorer and score decile of the labelled current scores: churners caught and lift.

    Sizes an outreach campaign: how many churners calling the top k tenths of
    customers reaches, and how much better than calling at random that is.
    """
    return ev.lift_table(evaluation_rows(spark, root), SCORER, bins=10)


def calibration_by_bucket(spark: SparkSession, root: str) -> DataFrame:
    """Per scorer, mean score against observed churn in tenths of the probability range.

    Checks whether a scorer's output can be read as a churn probability before
    it is used to size outreach or to set a cost-based cutoff.
    """
    return ev.calibration_table(evaluation_rows(spark, root), SCORER, buckets=10)


def best_f1_threshold(spark: SparkSession, root: str) -> DataFrame:
    return ev.best_f1(ev.cumulative_counts(_scorer_counts(spark, root), SCORER), SCORER)


def cost_optimal_threshold(spark: SparkSession, root: str, miss_cost: float = MISS_COST, alarm_cost: float = ALARM_COST) -> DataFrame:
    return ev.cost_optimal(ev.cumulative_counts(_scorer_counts(spark, root), SCORER), SCORER, miss_cost, alarm_cost)


def approx_pr_curve(spark: SparkSession, root: str) -> DataFrame:
    return ev.downsampled_curve(ev.cumulative_counts(_scorer_counts(spark, root), SCORER), SCORER)


def approx_score_quantiles(spark: SparkSession, root: str) -> DataFrame:
    probs = [0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99]
    agg = current_scores(spark, root).groupBy("scorer").agg(
        F.count(F.lit(1)).alias("n_scores"), F.percentile_approx("score", probs, 10_000).alias("_q")
    )
    entries = F.array(*[F.struct(F.lit(p).alias("p"), F.col("_q")[i].alias("value")) for i, p in enumerate(probs)])
    return agg.select("scorer", F.inline(entries), "n_scores")


def approx_distinct_customers(spark: SparkSession, root: str) -> DataFrame:
    return deliveries(spark, root).groupBy("scorer").agg(
        F.approx_count_distinct("CustomerId", 0.01).alias("approx_customers"),
        F.count(F.lit(1)).alias("deliveries"),
    )


def threshold_flag(spark: SparkSession, root: str) -> DataFrame:
    return scores.flag_at_cutoffs(current_scores(spark, root), scores.planned_cutoffs(plans(spark, root)))


def score_delivery_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Write the deliveries, each once however often it was sent, and return them as written."""
    out = new_output_dir(spark, "score_delivery_dedup")
    scores.dedup_deliveries(deliveries(spark, root)).write.parquet(out)
    return spark.read.parquet(out)


def delivery_lateness_profile(spark: SparkSession, root: str) -> DataFrame:
    return scores.lateness_profile(deliveries(spark, root))


def monthly_scorer_report(spark: SparkSession, root: str) -> DataFrame:
    """Precision and recall at each operating cutoff per scorer and month of scoring."""
    cutoffs = scores.planned_cutoffs(plans(spark, root), "operating_point")
    rows = evaluation_rows(spark, root).withColumn("month", utc_month(F.col("scored_at")))
    flagged = F.col("score") >= F.col("threshold")
    churner = F.col("label") == 1
    agg = rows.join(F.broadcast(cutoffs), on="scorer", how="inner").groupBy("scorer", "threshold", "month").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(churner).alias("churners"),
        F.count_if(flagged).alias("flagged"),
        F.count_if(flagged & churner).alias("true_flags"),
    )
    return agg.withColumns(
        {
            "precision": F.when(F.col("flagged") != 0, F.col("true_flags") / F.col("flagged")).otherwise(0.0),
            "recall": F.when(F.col("churners") != 0, F.col("true_flags") / F.col("churners")).otherwise(0.0),
        }
    )


def latest_scores_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Apply the score deliveries to a fresh current-score table and return it."""
    from churnkit.plans.score_table import create_score_table, upsert_deliveries

    table_dir = new_output_dir(spark, "latest_scores_upsert")
    create_score_table(spark, table_dir)
    return upsert_deliveries(spark, table_dir, deliveries(spark, root))
