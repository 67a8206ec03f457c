import random

import pytest
from pyspark.sql import functions as F

from churnkit.operators.effects import driver_effects

NUMBERS, CATEGORIES = ["a", "b", "flat"], ["c", "d", "none"]
SCHEMA = "a int, b decimal(20,2), flat int, c string, d int, none string, Exited int"


def by_hand(rows, name, kind):
    pairs = [(row[name], row["Exited"]) for row in rows if row["Exited"] in (0, 1) and row[name] is not None]
    if len({x for x, _ in pairs}) < 2 or len({y for _, y in pairs}) < 2:
        return len(pairs), None
    mean = lambda values: sum(values) / len(values)
    my = mean([y for _, y in pairs])
    total = sum((y - my) ** 2 for _, y in pairs)
    if kind == "category":
        of = lambda x: mean([y for v, y in pairs if v == x])
        return len(pairs), (sum((of(x) - my) ** 2 for x, _ in pairs) / total) ** 0.5
    mx = mean([float(x) for x, _ in pairs])
    return len(pairs), abs(sum((float(x) - mx) * (y - my) for x, y in pairs)) / (sum((float(x) - mx) ** 2 for x, _ in pairs) * total) ** 0.5


@pytest.fixture(scope="module")
def customers(spark):
    draw = random.Random(6)
    rows = []
    for _ in range(400):
        y = draw.choice([0, 0, 1, None, 2])
        rows.append((draw.choice([None, *range(9)]), None, 5, draw.choice(["x", "X", "", None]), draw.randrange(3) + (y or 0), None, y))
    return spark.createDataFrame(rows, SCHEMA).withColumn("b", (F.col("a") * F.col("d")).cast("decimal(20,2)")).persist()


def test_equals_the_definition(customers):
    rows = customers.collect()
    found = driver_effects(customers, NUMBERS, CATEGORIES).collect()
    for row in found:
        n, effect = by_hand(rows, row.feature, row.kind)
        assert row.n_rows == n and row.effect == (None if effect is None else pytest.approx(effect, abs=1e-9)), row
    ranked = sorted(found, key=lambda row: (row.effect is None, -(row.effect or 0), row.feature))
    assert [row.rank_no for row in ranked] == [1, 2, 3, 4, 5, 6]


def test_units_and_names_change_nothing(customers):
    other = customers.withColumn("a", F.col("a") * -7 + 3).withColumn("c", F.concat(F.lit("new "), "c")).withColumn("d", 9 - F.col("d"))
    effects = lambda df: {row.feature: row.effect for row in driver_effects(df, NUMBERS, CATEGORIES).collect()}
    assert effects(other) == pytest.approx(effects(customers), abs=1e-9)


def test_empty_table(customers):
    found = driver_effects(customers.limit(0), NUMBERS, CATEGORIES).collect()
    assert {(row.n_rows, row.effect) for row in found} == {(0, None)} and len(found) == 6
