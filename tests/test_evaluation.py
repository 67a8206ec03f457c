import itertools

import pytest
from pyspark.sql import functions as F

from churnkit.operators import evaluation as ev

LABELS = [1, 0, 1, 1, 0, 0, 1, 0, 0, 0]
SCORES = [0.9, 0.8, 0.6, 0.5, 0.5, 0.4, 0.3, 0.2, 0.1, 0.1]


@pytest.fixture
def ten(spark):
    return spark.createDataFrame([("m", s, y) for s, y in zip(SCORES, LABELS)], "scorer string, score double, label int")


def test_report_at_half(ten):
    counts = ev.counts_at_cutoffs(ev.score_counts(ten, ["scorer"]), ten.sparkSession.createDataFrame([("m", 0.5)], "scorer string, threshold double"), ["scorer"])
    got = {r["row_label"]: r for r in ev.report(counts, ["scorer", "threshold"]).collect()}
    assert got["1"]["precision"] == pytest.approx(0.6) and got["1"]["recall"] == pytest.approx(0.75)
    assert got["0"]["precision"] == pytest.approx(0.8) and got["0"]["recall"] == pytest.approx(0.6667, abs=1e-4)
    assert got["macro avg"]["f1"] == pytest.approx(0.6970, abs=1e-4)
    assert got["weighted avg"]["f1"] == pytest.approx(0.7030, abs=1e-4)
    assert got["accuracy"]["f1"] == pytest.approx(0.7) and got["accuracy"]["precision"] is None


def test_default_rule_treats_half_as_zero(ten):
    counts = ev.confusion_counts(ten, ["scorer"], "label", F.col("score") > 0.5)
    got = {r["row_label"]: r for r in ev.report(counts, ["scorer"]).collect()}
    assert got["1"]["precision"] == pytest.approx(2 / 3) and got["1"]["recall"] == pytest.approx(0.5)


def test_pr_curve_ten_rows(ten):
    curve = {r["threshold"]: (r["precision"], r["recall"]) for r in ev.pr_curve(ev.score_counts(ten, ["scorer"]), ["scorer"]).collect()}
    want = {0.1: (0.4, 1), 0.2: (0.5, 1), 0.3: (4 / 7, 1), 0.4: (0.5, 0.75), 0.5: (0.6, 0.75), 0.6: (2 / 3, 0.5),
            0.8: (0.5, 0.25), 0.9: (1, 0.25), None: (1, 0)}
    assert set(curve) == set(want)
    for t, (p, r) in want.items():
        assert curve[t] == (pytest.approx(p), pytest.approx(r))


def test_best_f1_ten_rows(ten):
    row = ev.best_f1(ev.cumulative_counts(ev.score_counts(ten, ["scorer"]), ["scorer"]), ["scorer"]).first()
    assert row["threshold"] == 0.3 and row["flagged"] == 7
    assert row["f1"] == pytest.approx(0.7273, abs=1e-4)


def brute_auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def test_auc_and_cost_match_brute_force(spark):
    import random

    rnd = random.Random(7)
    rows = [("a" if i % 2 else "b", round(rnd.random(), 2), int(rnd.random() < 0.3)) for i in range(600)]
    df = spark.createDataFrame(rows, "scorer string, score double, label int")
    cum = ev.cumulative_counts(ev.score_counts(df, ["scorer"]), ["scorer"])
    aucs = {r["scorer"]: r["auc"] for r in ev.roc_auc(cum, ["scorer"]).collect()}
    costs = {r["scorer"]: r for r in ev.cost_optimal(cum, ["scorer"], 5.0, 1.0).collect()}
    for g in ("a", "b"):
        sc = [s for k, s, y in rows if k == g]
        lb = [y for k, s, y in rows if k == g]
        assert aucs[g] == pytest.approx(brute_auc(sc, lb), abs=1e-12)
        best = None
        for t in sorted(set(sc)):
            cost = 5 * sum(1 for s, y in zip(sc, lb) if y == 1 and s < t) + sum(1 for s, y in zip(sc, lb) if y == 0 and s >= t)
            if best is None or cost <= best[0]:
                best = (cost, t)
        assert (costs[g]["total_cost"], costs[g]["threshold"]) == best


def test_precision_at_recall_and_downsampling(spark):
    import random

    rnd = random.Random(3)
    rows = [("a", round(rnd.random(), 3), int(rnd.random() < 0.4)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "scorer string, score double, label int")
    cum = ev.cumulative_counts(ev.score_counts(df, ["scorer"]), ["scorer"])
    points = ev.pr_points(cum, ["scorer"]).join(
        cum.select("scorer", F.col("score").alias("threshold"), "cum_pos", "total_pos"), on=["scorer", "threshold"]
    )
    exact = [(r["threshold"], r["precision"], r["recall"]) for r in points.collect()]
    for r in ev.precision_at_recall(points, ["scorer"]).collect():
        reach = [(p, t) for t, p, rec in exact if rec >= r["recall_level"] - 1e-12]
        assert (r["best_precision"], r["threshold_at_best"]) == max(reach)
    sampled = ev.downsampled_curve(cum, ["scorer"]).collect()
    assert len(sampled) <= 1001
    on_curve = {t: (p, rec) for t, p, rec in exact}
    ts = sorted(r["threshold"] for r in sampled)
    for r in sampled:
        assert on_curve[r["threshold"]] == (r["precision"], r["recall"])
    scores = sorted(s for _, s, _ in rows)
    assert ts[0] == scores[0] and ts[-1] == scores[-1]
    for lo, hi in zip(ts, ts[1:]):
        between = sum(1 for s in scores if lo < s < hi)
        assert between <= 0.002 * len(scores) + max(scores.count(lo), scores.count(hi))


def test_lift_table_matches_brute_force(spark):
    import math
    import random

    from churnkit.operators import evaluation as ev

    rng = random.Random(7)
    rows = []
    for cid in range(1, 38):  # 37 labelled rows: bins differ in size; scores tie across bin edges
        rows.append(("a", cid, rng.choice([0.9, 0.5, 0.5, 0.2, 0.1, 1.5, -0.3]), rng.choice([0, 1])))
    rows += [("a", 100, 0.7, None), ("a", 101, 0.7, 2)]  # odd rows: no label, a label that is not 0/1
    rows += [("b", cid, 0.3, 0) for cid in range(1, 8)]  # a group without churners
    df = spark.createDataFrame(rows, "scorer string, CustomerId long, score double, label int")
    got = {(r.scorer, r.bin): r for r in ev.lift_table(df, ["scorer"], bins=10).collect()}

    want = {}
    for g in ("a", "b"):
        grp = sorted([r for r in rows if r[0] == g and r[3] in (0, 1)], key=lambda r: (-r[2], r[1]))
        n, pos = len(grp), sum(r[3] for r in grp)
        cum_c = cum_p = 0
        for b in range(1, 11):
            members = [r for i, r in enumerate(grp, start=1) if math.ceil(10 * i / n) == b]
            if not members:
                continue
            c, p = len(members), sum(r[3] for r in members)
            cum_c, cum_p = cum_c + c, cum_p + p
            want[(g, b)] = (c, p, cum_c, cum_p, (p / c) / (pos / n) if pos else None, cum_p / pos if pos else None)
    assert set(got) == set(want)
    for k, (c, p, cc, cp, lift, capture) in want.items():
        r = got[k]
        assert (r.customers, r.churners, r.cum_customers, r.cum_churners) == (c, p, cc, cp)
        assert (r.lift is None) == (lift is None) and (lift is None or abs(r.lift - lift) < 1e-12)
        assert (r.capture_rate is None) == (capture is None) and (capture is None or abs(r.capture_rate - capture) < 1e-12)
    assert sum(r.customers for r in got.values() if r.scorer == "a") == 37


def test_calibration_buckets_by_hand(spark):
    from churnkit.operators import evaluation as ev

    rows = [("a", 0.05, 0), ("a", 0.0, 1), ("a", 0.95, 1), ("a", 1.0, 1), ("a", 1.7, 0), ("a", -0.2, 0), ("a", 0.5, None), ("a", 0.5, 3)]
    df = spark.createDataFrame(rows, "scorer string, score double, label int")
    got = {r.bucket: (r.customers, r.churners, round(r.mean_score, 12), round(r.gap, 12)) for r in ev.calibration_table(df, ["scorer"]).collect()}
    # Out-of-range scores land in the end buckets; unlabelled and non-0/1 rows are left out.
    assert got == {0: (3, 1, round((0.05 + 0.0 - 0.2) / 3, 12), round(1 / 3 - (0.05 + 0.0 - 0.2) / 3, 12)),
                   9: (3, 2, round((0.95 + 1.0 + 1.7) / 3, 12), round(2 / 3 - (0.95 + 1.0 + 1.7) / 3, 12))}


def test_scaled_costs_keep_the_cutoff(spark):
    # At both scores the cost is 5: one missed churner, or five needless calls.
    cum = spark.createDataFrame([("s", 1.0, 1, 1, 6 + 1, 2), ("s", 0.5, 7, 2, 7, 2)], "scorer string, score double, cum_n long, cum_pos long, total_n long, total_pos long")
    for scale in (1.0, 0.01, 0.1):
        assert ev.cost_optimal(cum, ["scorer"], 5 * scale, scale).first().threshold == 1.0


def test_measures_without_rows_still_have_a_test_row(spark):
    from churnkit.operators import stats

    rows = spark.createDataFrame([], "Exited int, Age int, Tenure int")
    tested = stats.welch_ttest(rows, ["Age", "Tenure"]).collect()
    assert [(r.measure, r.n0, r.n1, r.p_value) for r in tested] == [("Age", 0, 0, None), ("Tenure", 0, 0, None)]
