from decimal import Decimal

from pyspark.sql import functions as F

from churnkit.operators import profile
from churnkit.sources.customers import CUSTOMER_SCHEMA, classify_rows, kept_customers


def row(rn, cid, surname="Smith", geo="France", gender="Male", exited=0, products=1):
    return (rn, cid, surname, 600, geo, gender, 40, 3, Decimal("0.00"), products, 1, 1, Decimal("1.00"), exited)


def test_load_reasons_and_cover(spark):
    rows = [
        row(1, 10),
        row(1, 10),  # a copy
        row(2, None),
        row(3, 30),
        row(4, 30),
        row(5, 50, surname="x" * 51),
        row(6, 60, geo="Federal Republic of Germany"),
        row(7, 70, surname="é" * 50),  # 50 code points is within the width
    ]
    df = spark.createDataFrame(rows, CUSTOMER_SCHEMA)
    got = {r["RowNumber"]: r["reject_reason"] for r in classify_rows(df).collect()}
    assert got == {1: None, 2: "null_key", 3: "shared_key", 4: "shared_key", 5: "long_text", 6: "long_text", 7: None}
    assert sorted(r[0] for r in kept_customers(df).select("RowNumber").collect()) == [1, 7]


def test_key_conflicts_list_rows_and_differences(spark):
    rows = [row(1, 10, geo="France"), row(2, 10, geo="Spain"), row(3, 10, geo=None), row(4, 40), row(5, 50), row(6, 50)]
    df = spark.createDataFrame(rows, CUSTOMER_SCHEMA)
    got = {r[0]: (r[1], r[2], r[3]) for r in profile.customer_key_conflicts(df).collect()}
    assert got == {10: (3, [1, 2, 3], ["Geography"]), 50: (2, [5, 6], [])}


def test_validation_counts(spark):
    rows = [row(1, 10, gender="F"), row(1, 10, gender="F"), row(2, 20, products=0, exited=None), row(3, 20)]
    df = spark.createDataFrame(rows, CUSTOMER_SCHEMA)
    got = {(r[0], r[1]): (r[2], r[3]) for r in profile.validation_report(df).collect()}
    assert got[("RowNumber", "repeated_row")] == (1, 3)
    assert got[("Gender", "out_of_domain")] == (1, 3)
    assert got[("NumOfProducts", "out_of_domain")] == (1, 3)
    assert got[("Exited", "null")] == (1, 3)
    assert got[("Exited", "out_of_domain")] == (0, 3)
    assert got[("CustomerId", "shared_key")] == (2, 3)
    assert len(got) == 14 + 1 + 1 + 3 + 8


def test_preview_takes_smallest_row_numbers(spark):
    rows = [row(n, n) for n in (9, 3, 3, 7, 1, 5, 2, 8)]
    df = spark.createDataFrame(rows, CUSTOMER_SCHEMA).repartition(3)
    assert [r[0] for r in profile.preview_rows(df).collect()] == [1, 2, 3, 5, 7]


def test_schema_profile_of_empty_table(spark):
    df = spark.createDataFrame([], CUSTOMER_SCHEMA)
    got = profile.schema_profile(df).collect()
    assert len(got) == 14
    assert {(r["non_null"], r["total_rows"]) for r in got} == {(0, 0)}
    assert got[8]["data_type"] == "decimal(20,2)"


def test_table_load_writes_kept_and_quarantined_rows_that_cover_the_input(spark, sf0001):
    from churnkit.plans import customer_jobs

    kept = customer_jobs.customer_table_load(spark, sf0001)
    table_dir = kept.inputFiles()[0].split("/rows/")[0]
    rejects = customer_jobs.customer_rejects(spark, table_dir)
    kept_ids = {r[0] for r in kept.select("RowNumber").collect()}
    rejected = {r[0]: r[1] for r in rejects.select("RowNumber", "reason").collect()}
    distinct = {r[0] for r in spark.read.parquet(f"{sf0001}/bank_customers.parquet").select("RowNumber").distinct().collect()}
    assert kept.count() == len(kept_ids)
    assert not kept_ids & set(rejected) and kept_ids | set(rejected) == distinct
    assert set(rejected.values()) <= {"null_key", "shared_key", "long_text"}
