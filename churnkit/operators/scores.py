"""Score deliveries: validity, the current score per customer, dedup and lateness."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnkit.functions.exact import utc_month

SCORE_COLUMNS = ["scorer", "CustomerId", "score_id", "score", "label", "scored_at", "received_at"]
#: More than the distance between any two 64-bit ids.
ID_SPAN = Decimal(2**64)


def is_valid_delivery() -> F.Column:
    """A delivery can be applied when it names a customer and carries a real score."""
    return F.col("CustomerId").isNotNull() & F.col("score").isNotNull() & ~F.isnan(F.col("score"))


def valid_deliveries(deliveries: DataFrame) -> DataFrame:
    return deliveries.where(is_valid_delivery())


def invalid_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deliveries that are never applied, with the reason."""
    return deliveries.where(~is_valid_delivery()).withColumn(
        "reason", F.when(F.col("CustomerId").isNull(), "null_customer").otherwise("bad_score")
    )


def latest_scores(deliveries: DataFrame) -> DataFrame:
    """One row per (scorer, CustomerId): the valid delivery with the greatest scored_at,
    ties by the greatest score_id.

    Both are packed into one decimal to order by.  With values of fixed width only, Spark
    takes a hash aggregate with a map-side partial, so a customer with many deliveries does
    not gather them in one place, and the answer does not depend on arrival order.
    """
    micros = F.unix_micros("scored_at").cast("decimal(19,0)")
    order = micros * F.lit(ID_SPAN) + F.col("score_id").cast("decimal(19,0)")
    values = ["score_id", "score", "label", "scored_at", "received_at"]
    return (
        valid_deliveries(deliveries)
        .withColumn("_order", order)
        .groupBy("scorer", "CustomerId")
        .agg(*[F.max_by(c, "_order").alias(c) for c in values])
    )


def evaluation_rows(deliveries: DataFrame) -> DataFrame:
    """Current scores with a known outcome: the rows every evaluation uses."""
    return latest_scores(deliveries).where(F.col("label").isNotNull())


def dedup_deliveries(deliveries: DataFrame) -> DataFrame:
    """Collapse resent deliveries (same customer, scorer, score, label and scored_at).

    Grouping treats null as equal to null and NaN as equal to NaN.
    """
    content = ["CustomerId", "scorer", "score", "label", "scored_at"]
    return deliveries.groupBy(*content).agg(
        F.min("score_id").alias("score_id"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.count(F.lit(1)).alias("copies"),
    ).select("score_id", *content, "first_received_at", "last_received_at", "copies")


#: Time chunks of the running maximum, from short to long, in microseconds: a second, a day.
CHUNKS = [1_000_000, 86_400_000_000]


def latest_before(moments: DataFrame) -> DataFrame:
    """``scorer``, ``received`` and ``before``: the greatest ``scored`` among the scorer's earlier moments of receipt.

    ``moments`` has one row per scorer and ``received``.  The running maximum is taken within each
    second, over the seconds of each day, and over the days.  So no task sees more than the million
    microseconds of a second, however many scores a day brings.
    """
    earlier = lambda chunk: Window.partitionBy("scorer", chunk).orderBy("received").rowsBetween(Window.unboundedPreceding, -1)
    levels = moments.withColumns({f"chunk{k}": F.floor(F.col("received") / size) for k, size in enumerate(CHUNKS)})
    marked = levels.withColumn("before", F.max("scored").over(earlier("chunk0")))
    upper = levels
    for k in range(len(CHUNKS)):
        above = f"chunk{k + 1}" if k + 1 < len(CHUNKS) else F.lit(0)
        upper = upper.groupBy("scorer", *[f"chunk{i}" for i in range(k, len(CHUNKS))]).agg(F.max("scored").alias("scored"))
        window = Window.partitionBy("scorer", above).orderBy(f"chunk{k}").rowsBetween(Window.unboundedPreceding, -1)
        prior = upper.select("scorer", f"chunk{k}", F.max("scored").over(window).alias(f"before{k}"))
        marked = marked.join(prior, ["scorer", f"chunk{k}"])
    return marked.select("scorer", "received", F.greatest("before", *[f"before{k}" for k in range(len(CHUNKS))]).alias("before"))


def lateness_profile(deliveries: DataFrame) -> DataFrame:
    """Deliveries, late deliveries (over 24 h), largest delay and out-of-order rows per scorer and month.

    A row is out of order when its scored_at is earlier than the latest scored_at
    among the scorer's rows received strictly earlier.
    """
    rows = deliveries.select(
        "scorer", F.unix_micros("scored_at").alias("scored"), F.unix_micros("received_at").alias("received"), utc_month(F.col("received_at")).alias("month")
    )
    counted = rows.groupBy("scorer", "month", "received", "scored").agg(F.count(F.lit(1)).alias("n"))
    before = latest_before(rows.groupBy("scorer", "received").agg(F.max("scored").alias("scored")))
    delay = F.col("received") - F.col("scored")
    total = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0)).cast("long")
    return counted.join(before, ["scorer", "received"]).groupBy("scorer", "month").agg(
        F.sum("n").cast("long").alias("deliveries"),
        total(delay > 24 * 3_600_000_000).alias("late_deliveries"),
        (F.max(delay) / F.lit(3_600_000_000.0)).alias("max_delay_hours"),
        total(F.col("scored") < F.col("before")).alias("out_of_order"),
    )


def planned_cutoffs(plans: DataFrame, purpose: str | None = None) -> DataFrame:
    """Distinct (scorer, threshold) of the cutoff plans, optionally of one purpose."""
    if purpose is not None:
        plans = plans.where(F.col("purpose") == purpose)
    return plans.select("scorer", "threshold").distinct()


def flag_at_cutoffs(current: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """One row per (scorer, CustomerId, threshold) with ``flag`` = score >= threshold."""
    # The plan table is a fixed handful of rows.
    return current.join(F.broadcast(cutoffs), on="scorer", how="inner").select(
        "scorer",
        "CustomerId",
        "threshold",
        "score",
        (F.col("score") >= F.col("threshold")).cast("int").alias("flag"),
    )
