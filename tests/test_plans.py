"""Physical plans: filters reach the scan, no Cartesian products, and no
Python evaluation outside the model-call operator."""

import pytest

from shopflow.plans import forecasting, landing, reporting, zone_jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_hour_range_is_pushed_to_the_scan(spark, small):
    plan = _plan(landing.read_bronze_hours(spark, small))
    assert "PushedFilters" in plan and "object_key" in plan.split("PushedFilters")[1][:300]


@pytest.mark.parametrize("job", [
    zone_jobs.daily_sales_table,
    forecasting.forecast_demand, forecasting.forecast_backtest, reporting.duplicate_delivery_report,
    reporting.job_row_counts, forecasting.model_vs_mean_forecast,
])
def test_no_cartesian_product_or_python(spark, small, job):
    plan = _plan(job(spark, small))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, small):
    plan = _plan(reporting.late_arrival_report(spark, small))
    schema = plan.split("ReadSchema:")[1].split("\n")[0] if "ReadSchema:" in plan else plan
    assert "product_name" not in schema


def test_interactions_do_not_read_long_text_columns(spark, small):
    plan = _plan(zone_jobs.interactions_table(spark, small))
    schemas = plan.split("ReadSchema:")[1:]
    assert schemas and all("product_name" not in s.split("\n")[0] for s in schemas)
