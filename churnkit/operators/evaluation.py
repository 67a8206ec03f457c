"""Classification metrics computed from counts, never from collected rows.

Every metric here is derived from per-group counts.  Scored rows are first
reduced to one row per (group, distinct score) with the number of positives and
rows; cutoffs, curves and areas then work on that reduced table, so a sweep over
many cutoffs costs one scan of the scores.  A zero denominator gives 0 in
reports, as classification reports conventionally do.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnkit.operators.ordering import order_bucket, probability_bucket, rank_by_score_desc, running_totals_desc

REPORT_LABELS = ["0", "1", "accuracy", "macro avg", "weighted avg"]


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num.cast("double") / den).otherwise(F.lit(0.0))


def confusion_counts(rows: DataFrame, groups: Sequence[str], label: str, predicted: Column) -> DataFrame:
    """Per group: tn, fp, fn, tp over rows with a 0/1 label."""
    rows = rows.where(F.col(label).isin(0, 1)).withColumn("_p", predicted.cast("int"))
    y, p = F.col(label), F.col("_p")
    return rows.groupBy(*groups).agg(
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
    )


def confusion_long(counts: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Four rows per group, (actual, predicted, count); empty cells give 0."""
    cells = [(0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp")]
    entries = F.array(
        *[
            F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(c).cast("long").alias("count"))
            for a, p, c in cells
        ]
    )
    return counts.select(*groups, F.inline(entries))


def accuracy(counts: DataFrame, groups: Sequence[str]) -> DataFrame:
    n = F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")
    return counts.select(*groups, n.cast("long").alias("n"), _ratio(F.col("tn") + F.col("tp"), n).alias("accuracy"))


def report(counts: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Five rows per group: classes '0' and '1', 'accuracy', 'macro avg', 'weighted avg'."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    n = tn + fp + fn + tp
    p1 = _ratio(tp, tp + fp)
    r1 = _ratio(tp, tp + fn)
    p0 = _ratio(tn, tn + fn)
    r0 = _ratio(tn, tn + fp)
    s0 = tn + fp
    s1 = tp + fn

    def f1(p: Column, r: Column) -> Column:
        return F.when(p + r != 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))

    f0, f1_ = f1(p0, r0), f1(p1, r1)
    acc = _ratio(tn + tp, n)

    def wavg(a: Column, b: Column) -> Column:
        return _ratio(a * s0 + b * s1, n)

    def row(label: str, p, r, f, s):
        return F.struct(
            F.lit(label).alias("row_label"),
            p.cast("double").alias("precision"),
            r.cast("double").alias("recall"),
            f.cast("double").alias("f1"),
            s.cast("long").alias("support"),
        )

    null = F.lit(None).cast("double")
    entries = F.array(
        row("0", p0, r0, f0, s0),
        row("1", p1, r1, f1_, s1),
        row("accuracy", null, null, acc, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1_) / 2, n),
        row("weighted avg", wavg(p0, p1), wavg(r0, r1), wavg(f0, f1_), n),
    )
    return counts.select(*groups, F.inline(entries))


def score_counts(rows: DataFrame, groups: Sequence[str], score: str = "score", label: str = "label") -> DataFrame:
    """One row per (groups, distinct score): ``n`` rows and ``pos`` rows with label 1."""
    return rows.groupBy(*groups, score).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == 1).alias("pos")
    )


def counts_at_cutoffs(counts: DataFrame, cutoffs: DataFrame, groups: Sequence[str], score: str = "score") -> DataFrame:
    """tn, fp, fn, tp per (groups, threshold) with the rule score >= threshold.

    ``counts`` comes from :func:`score_counts`; ``cutoffs`` holds (groups, threshold).
    """
    flagged = F.col(score) >= F.col("threshold")
    neg = F.col("n") - F.col("pos")
    return counts.join(cutoffs, on=list(groups), how="inner").groupBy(*groups, "threshold").agg(
        F.sum(F.when(~flagged, neg).otherwise(0)).cast("long").alias("tn"),
        F.sum(F.when(flagged, neg).otherwise(0)).cast("long").alias("fp"),
        F.sum(F.when(~flagged, F.col("pos")).otherwise(0)).cast("long").alias("fn"),
        F.sum(F.when(flagged, F.col("pos")).otherwise(0)).cast("long").alias("tp"),
    )


def cumulative_counts(counts: DataFrame, groups: Sequence[str], score: str = "score") -> DataFrame:
    """Add ``cum_n`` and ``cum_pos`` (rows at or above each score) and group totals ``total_n``, ``total_pos``."""
    cum = running_totals_desc(counts, groups, score, ["n", "pos"], order_bucket(F.col(score)))
    totals = counts.groupBy(*groups).agg(F.sum("n").alias("total_n"), F.sum("pos").alias("total_pos"))
    return cum.join(totals, on=list(groups), how="inner")


def pr_points(cum: DataFrame, groups: Sequence[str], score: str = "score", keep: Sequence[str] = ()) -> DataFrame:
    """Precision and recall at every distinct score (no end point), with the ``keep`` columns of ``cum``."""
    return cum.select(
        *groups,
        F.col(score).alias("threshold"),
        (F.col("cum_pos") / F.col("cum_n")).alias("precision"),
        F.when(F.col("total_pos") != 0, F.col("cum_pos") / F.col("total_pos")).alias("recall"),
        *keep,
    )


def pr_curve(counts: DataFrame, groups: Sequence[str], score: str = "score") -> DataFrame:
    """Exact precision-recall curve: a point per distinct score plus the end point
    (threshold null, precision 1, recall 0) per group."""
    points = pr_points(cumulative_counts(counts, groups, score), groups, score)
    ends = counts.select(*groups).distinct().select(
        *groups,
        F.lit(None).cast("double").alias("threshold"),
        F.lit(1.0).alias("precision"),
        F.lit(0.0).alias("recall"),
    )
    return points.unionByName(ends)


def best_f1(cum: DataFrame, groups: Sequence[str], score: str = "score") -> DataFrame:
    """The cutoff with the highest F1 per group (ties to the highest cutoff); groups need a positive."""
    p = F.col("cum_pos") / F.col("cum_n")
    r = F.col("cum_pos") / F.col("total_pos")
    f1 = 2 * F.col("cum_pos") / (F.col("cum_n") + F.col("total_pos"))  # one division, so equal F1 values stay equal
    scored = cum.where(F.col("total_pos") > 0).select(
        *groups, F.struct(f1.alias("f1"), F.col(score).alias("threshold"), p.alias("precision"), r.alias("recall"), F.col("cum_n").alias("flagged")).alias("_c")
    )
    best = scored.groupBy(*groups).agg(F.max("_c").alias("_b"))
    return best.select(
        *groups,
        F.col("_b.threshold").alias("threshold"),
        F.col("_b.precision").alias("precision"),
        F.col("_b.recall").alias("recall"),
        F.col("_b.f1").alias("f1"),
        F.col("_b.flagged").cast("long").alias("flagged"),
    )


def cost_optimal(cum: DataFrame, groups: Sequence[str], miss_cost: float, alarm_cost: float, score: str = "score") -> DataFrame:
    """The cutoff with the lowest miss/alarm cost per group (ties to the highest cutoff).

    Costs are compared as exact decimals, so scaling both unit costs keeps the cutoff.
    """
    missed = F.col("total_pos") - F.col("cum_pos")
    alarms = F.col("cum_n") - F.col("cum_pos")
    cost = F.lit(Decimal(str(miss_cost))) * missed + F.lit(Decimal(str(alarm_cost))) * alarms
    scored = cum.select(
        *groups,
        F.struct(
            (-cost).alias("_neg_cost"),
            F.col(score).alias("threshold"),
            missed.cast("long").alias("missed"),
            alarms.cast("long").alias("false_alarms"),
            F.col("cum_n").cast("long").alias("flagged"),
            cost.cast("double").alias("total_cost"),
        ).alias("_c"),
    )
    best = scored.groupBy(*groups).agg(F.max("_c").alias("_b"))
    return best.select(*groups, *[F.col("_b." + c).alias(c) for c in ("threshold", "missed", "false_alarms", "flagged", "total_cost")])


def roc_auc(cum: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Area under the ROC curve per group, ties counting one half.

    With ``neg`` and ``cum_neg`` the negatives at and at-or-above each score,
    AUC = (P N - sum(pos x cum_neg) + sum(pos x neg) / 2) / (P N).
    """
    neg = (F.col("n") - F.col("pos")).cast("double")
    cum_neg = (F.col("cum_n") - F.col("cum_pos")).cast("double")
    agg = cum.groupBy(*groups).agg(
        F.sum("pos").alias("positives"),
        F.sum(F.col("n") - F.col("pos")).alias("negatives"),
        F.sum(F.col("pos") * cum_neg).alias("_s1"),
        F.sum(F.col("pos") * neg).alias("_s2"),
    )
    pn = F.col("positives").cast("double") * F.col("negatives")
    return agg.select(
        *groups,
        F.col("positives").cast("long").alias("positives"),
        F.col("negatives").cast("long").alias("negatives"),
        F.when(pn > 0, (pn - F.col("_s1") + F.col("_s2") / 2) / pn).alias("auc"),
    )


def precision_at_recall(curve: DataFrame, groups: Sequence[str], levels: int = 10) -> DataFrame:
    """Best precision among curve points with recall >= k / levels, k = 1..levels.

    ``curve`` rows carry ``cum_pos`` and ``total_pos`` so that the comparison is
    exact in integers: each point expands to the levels it reaches.
    """
    reached = F.when(F.col("total_pos") > 0, F.floor(F.col("cum_pos") * levels / F.col("total_pos"))).otherwise(0)
    expanded = curve.select(
        *groups,
        F.struct(F.col("precision"), F.col("threshold")).alias("_pt"),
        F.explode(F.when(reached >= 1, F.sequence(F.lit(1), reached.cast("int")))).alias("_k"),
    )
    best = expanded.groupBy(*groups, "_k").agg(F.max("_pt").alias("_b"))
    grid = curve.select(*groups).distinct().select(*groups, F.explode(F.sequence(F.lit(1), F.lit(levels))).alias("_k"))
    return grid.join(best, on=[*groups, "_k"], how="left").select(
        *groups,
        (F.col("_k") / F.lit(float(levels))).alias("recall_level"),
        F.col("_b.precision").alias("best_precision"),
        F.col("_b.threshold").alias("threshold_at_best"),
    )


def downsampled_curve(cum: DataFrame, groups: Sequence[str], points: int = 1000, score: str = "score") -> DataFrame:
    """At most ``points + 1`` exact curve points per group.

    A score is kept when it is the first (highest) to enter one of ``points``
    equal slices of the group's rows, or the group's lowest score; so at most
    ``1 / points`` of the rows (plus ties of one score) lie between kept points.
    """
    slice_of = F.floor((F.col("cum_n") - 1) * points / F.col("total_n"))
    prev_slice_of = F.floor((F.col("cum_n") - F.col("n") - 1) * points / F.col("total_n"))
    first_in_slice = (F.col("cum_n") - F.col("n") == 0) | (slice_of != prev_slice_of)
    lowest = F.col("cum_n") == F.col("total_n")
    return pr_points(cum.where(first_in_slice | lowest), groups, score)


def lift_table(
    rows: DataFrame,
    groups: Sequence[str],
    bins: int = 10,
    score: str = "score",
    label: str = "label",
    key: str = "CustomerId",
) -> DataFrame:
    """Per group and score bin (bin 1 holds the highest scores): customers, churners and lift.

    Rows with a 0/1 label are ranked by score descending, ties by ``key``
    ascending; row r of the group's n rows falls in bin ceil(bins * r / n), so
    bins differ in size by at most one row and every row is counted once.  The
    rank is computed per (score, key range) cell, so no step orders all rows,
    or all rows of one tied score, in one task.  ``lift`` is the bin's churn rate over the group's,
    ``capture_rate`` the share of all churners caught in this and higher bins,
    ``cum_lift`` the churn rate of this and higher bins over the group's.
    """
    groups = list(groups)
    labelled = rows.where(F.col(label).isin(0, 1)).select(*groups, key, score, label)
    totals = labelled.groupBy(*groups).agg(F.count(F.lit(1)).alias("_n"), F.sum(label).alias("_pos"))
    ranked = rank_by_score_desc(labelled, score, key, groups, "_r")
    binned = ranked.join(totals, on=groups, how="inner").withColumn(
        "bin", ((F.col("_r") * bins + F.col("_n") - 1) / F.col("_n")).cast("long").cast("int")
    )
    per_bin = binned.groupBy(*groups, "bin").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum(label).cast("long").alias("churners"),
        F.max(score).alias("max_score"),
        F.min(score).alias("min_score"),
        F.first("_n").alias("_n"),
        F.first("_pos").alias("_pos"),
    )
    # At most ``bins`` rows per group from here on.
    upto = Window.partitionBy(*groups).orderBy("bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    overall = F.col("_pos").cast("double") / F.col("_n")
    cum_customers = F.sum("customers").over(upto)
    cum_churners = F.sum("churners").over(upto)
    rate = F.col("churners").cast("double") / F.col("customers")
    return per_bin.select(
        *groups,
        "bin",
        "customers",
        "churners",
        "max_score",
        "min_score",
        rate.alias("churn_rate"),
        cum_customers.alias("cum_customers"),
        cum_churners.alias("cum_churners"),
        F.when(F.col("_pos") > 0, rate / overall).alias("lift"),
        F.when(F.col("_pos") > 0, cum_churners / F.col("_pos")).alias("capture_rate"),
        F.when(F.col("_pos") > 0, (cum_churners / cum_customers) / overall).alias("cum_lift"),
    )


def calibration_table(rows: DataFrame, groups: Sequence[str], buckets: int = 10, score: str = "score", label: str = "label") -> DataFrame:
    """Per group and equal-width probability bucket: mean score beside the observed churn rate.

    Rows with a 0/1 label fall in bucket floor(score * buckets), scores outside
    [0, 1] in the end buckets.  ``gap`` is the observed rate minus the mean
    score: near 0 when scores can be read as probabilities.  One grouped
    aggregate with a map-side partial; buckets without rows are absent.
    """
    groups = list(groups)
    labelled = rows.where(F.col(label).isin(0, 1))
    bucket = probability_bucket(F.col(score), buckets)
    per_bucket = labelled.groupBy(*groups, bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum(label).cast("long").alias("churners"),
        F.avg(score).alias("mean_score"),
    )
    rate = F.col("churners").cast("double") / F.col("customers")
    return per_bucket.select(
        *groups,
        "bucket",
        (F.col("bucket") / F.lit(buckets)).alias("bucket_low"),
        ((F.col("bucket") + 1) / F.lit(buckets)).alias("bucket_high"),
        "customers",
        "churners",
        "mean_score",
        rate.alias("churn_rate"),
        (rate - F.col("mean_score")).alias("gap"),
    )
