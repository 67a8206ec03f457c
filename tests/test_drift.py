import datetime
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from churnkit.plans import drift_jobs

COLUMNS = [*drift_jobs.NUMBERS, *drift_jobs.CATEGORIES]
TYPES = {c: "string" if c in ("Geography", "Gender") else "decimal(20,2)" if c in ("Balance", "EstimatedSalary") else "int" for c in COLUMNS}
SCHEMA = "period date, " + ", ".join(f"{c} {t}" for c, t in TYPES.items())


def by_hand(own, base, numbers):
    own, base = ([x for x in side if x is not None] for side in (own, base))
    if not own or not base:
        return None
    share = lambda side, test: sum(map(test, side)) / len(side)
    if numbers:
        return max(abs(share(own, lambda x: x <= v) - share(base, lambda x: x <= v)) for v in {*own, *base})
    return sum(abs(share(own, lambda x: x == v) - share(base, lambda x: x == v)) for v in {*own, *base}) / 2


def test_equals_comparing_all_values(spark):
    draw = random.Random(4)

    def row(k, month):
        value = lambda c: None if draw.random() < 0.1 else (
            draw.choice(["France", "france", "Spain", ""]) if TYPES[c] == "string"
            else draw.randrange(k, k + 12) if draw.random() < 0.7 else 3)  # many ties
        values = {c: value(c) for c in COLUMNS}
        if month == 2:  # one column without values, one that lies on one side
            values |= {"Age": None, "Gender": None, "Tenure": 1000 + k}
        return (month and datetime.date(2024, month, 1), *values.values())

    own, base = [row(k % 9, 1 + k % 3) for k in range(300)], [row(k % 7, None) for k in range(200)]
    exact = lambda c, v: Decimal(v) if v is not None and TYPES[c].startswith("decimal") else v
    as_rows = lambda rows: spark.createDataFrame([(r[0], *map(exact, COLUMNS, r[1:])) for r in rows], SCHEMA)
    found = drift_jobs.drift_by_period(as_rows(own), as_rows(base).drop("period")).collect()
    assert len(found) == 3 * len(COLUMNS)
    for r in found:
        at = 1 + COLUMNS.index(r.column_name)
        mine = [x[at] for x in own if x[0] == r.period]
        expected = by_hand(mine, [x[at] for x in base], r.column_name in drift_jobs.NUMBERS)
        assert (r.n_rows, r.n_null) == (100, mine.count(None))
        assert r.distance == (None if expected is None else pytest.approx(expected, abs=1e-12)), r


def test_base_without_values(spark):
    rows = spark.createDataFrame([(datetime.date(2024, 1, 1), *[None] * len(COLUMNS))], SCHEMA).withColumn("Age", F.lit(5)).withColumn("Gender", F.lit("x"))
    found = drift_jobs.drift_by_period(rows, rows.drop("period").limit(0)).collect()
    assert [(r.n_rows, r.distance) for r in found] == [(1, None)] * len(COLUMNS)


def test_month_comes_from_the_folder(spark):
    names = ["exports/2024-03/a.csv", "2023-12/b.csv", "exports/2024-13/c.csv", "exports/x2024-03/d.csv", "2024-03.csv"]
    months = spark.createDataFrame([(n,) for n in names], "f string").select(drift_jobs.export_month(F.col("f"))).collect()
    assert [m[0] and str(m[0]) for m in months] == ["2024-03-01", "2023-12-01", None, None, None]
