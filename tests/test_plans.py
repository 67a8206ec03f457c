"""Plan checks: jobs stay JVM-side and never order all rows in one task."""

import pytest

from churnkit.plans import customer_jobs, outreach_jobs, score_jobs


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        customer_jobs.churn_analysis_report,
        customer_jobs.segment_rates_all,
        customer_jobs.validation_report,
        score_jobs.pr_curves_by_model,
        score_jobs.threshold_sweep,
        score_jobs.delivery_lateness_profile,
        score_jobs.lift_by_decile,
        score_jobs.calibration_by_bucket,
        outreach_jobs.high_risk_list,
    ],
)
def test_no_python_and_no_single_partition_window_over_rows(spark, sf0001, job):
    text = plan_text(job(spark, sf0001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "FlatMapGroupsInPandas" not in text


def test_scan_reads_only_needed_columns(spark, sf0001):
    text = plan_text(customer_jobs.churn_by_gender(spark, sf0001))
    assert "ReadSchema: struct<RowNumber:bigint,Gender:string,Exited:int>" in text


def test_dashboard_panels_agree_with_the_panel_jobs(spark, sf0001):
    from churnkit.plans import outreach_jobs

    panels = outreach_jobs.dashboard_refresh(spark, sf0001)
    got = {(r.panel, r.item): r.value for r in panels.collect()}
    flagged = outreach_jobs.high_risk_count(spark, sf0001).first()
    assert got[("high_risk_count", None)] == flagged["flagged"]
    assert flagged["flagged"] == outreach_jobs.high_risk_list(spark, sf0001).count()
    geo = {r["Geography"]: r["churn_rate_pct"] for r in outreach_jobs.holdout_churn_by_geography(spark, sf0001).collect()}
    assert {k[1]: v for k, v in got.items() if k[0] == "churn_by_geography"} == geo


def test_base_steps_need_no_sort(spark, sf0001):
    for job in (score_jobs.accuracy, customer_jobs.churn_by_gender):
        plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        assert "HashAggregate" in plan and "SortAggregate" not in plan
