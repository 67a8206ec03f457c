from churnkit.operators.cleaning import change_log, clean
from churnkit.operators.profile import validation_report
from churnkit.plans.model_jobs import kept_rows
from churnkit.sources.customers import CUSTOMER_SCHEMA


def test_known_spellings_and_domains(spark):
    template = (7, "Li", 600, "France", "Male", 200, 3, None, 1, 1, 0, None, 1)
    rows = [(k, *template) for k in range(5)]
    rows[1] = (1, 7, "Li", 299, " \tgerMANY ", "FEMALE", 200, 11, None, 0, 2, -1, None, 2)
    rows[2] = (2, 7, "Li", 850, "España", "F", None, 0, None, 4, None, 1, None, None)
    cleaned = clean(spark.createDataFrame(rows, CUSTOMER_SCHEMA))
    found = {row.RowNumber: tuple(row)[:-1] for row in cleaned.collect()}
    assert found.pop(1) == (1, 7, "Li", None, "Germany", "Female", 200, None, None, None, None, None, None, None)
    assert all(found[row[0]] == row for row in rows if row[0] != 1)
    assert change_log(cleaned).where("column_name = 'Geography'").collect() == [(1, "Geography", " \tgerMANY ", "Germany")]


def test_log_leads_back_and_a_second_cleaning_changes_nothing(spark, sf0001):
    rows = kept_rows(spark, sf0001).persist()
    cleaned = clean(rows).persist()
    back = {row.RowNumber: row.asDict() for row in cleaned.drop("changes").collect()}
    log = change_log(cleaned).collect()
    for entry in log:
        text = entry.column_name in ("Geography", "Gender")
        back[entry.RowNumber][entry.column_name] = entry.old_value if text else int(entry.old_value)
    assert back == {row.RowNumber: row.asDict() for row in rows.collect()} and log
    assert change_log(clean(cleaned.drop("changes"))).isEmpty()
    numbers = "rule = 'out_of_domain' and violations > 0 and column_name not in ('Geography', 'Gender')"
    assert validation_report(cleaned.drop("changes")).where(numbers).isEmpty()
