"""Plan shape: size-checked broadcasts, filters and column pruning at the scan,
and no Python in the hot path of the headline reports."""

import os

from conftest import data_dir
from pyspark.sql import functions as F

from quotelens.plans import jobs
from quotelens.sources.model import dimension, estimated_bytes, read_table


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def model_folder() -> str:
    return os.path.join(data_dir(), "sf0.01")


def test_small_lookup_side_is_marked_for_broadcast(spark):
    products = read_table(spark, model_folder(), "products")
    assert estimated_bytes(products) is not None
    items = read_table(spark, model_folder(), "quote_items")
    joined = items.join(dimension(products.select("unit", "product_id", "lob")), ["unit", "product_id"])
    assert "strategy=broadcast" in optimized(joined)


def test_side_over_the_limit_is_left_to_the_planner(spark):
    products = read_table(spark, model_folder(), "products")
    items = read_table(spark, model_folder(), "quote_items")
    joined = items.join(dimension(products, limit=0), ["unit", "product_id"])
    assert "strategy=broadcast" not in optimized(joined)
    assert joined.count() == items.join(products, ["unit", "product_id"]).count()


def test_created_window_reaches_the_scan(spark):
    df = jobs.created_between_job(spark, model_folder())
    plan = physical(df)
    assert "PushedFilters" in plan and "created_at" in plan.split("PushedFilters")[1][:400]


def test_scan_reads_only_needed_columns(spark):
    df = jobs.lob_revenue_job(spark, model_folder())
    plan = physical(df)
    scans = [line for line in plan.splitlines() if "item_attributes" in line and "ReadSchema" in line]
    assert scans
    for line in scans:
        schema = line.split("ReadSchema:")[1]
        assert "dual_dict_name" not in schema and "label" not in schema


def test_headline_reports_run_no_python(spark):
    for job in (jobs.finance_summary_job, jobs.summary_matrix_job, jobs.item_detail_job,
                jobs.pricelist_detail_job, jobs.renewal_approvals_job, jobs.voice_revenue_forecast_job):
        plan = physical(job(spark, model_folder()))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__


def test_estimate_grows_with_the_table(spark):
    small = read_table(spark, os.path.join(data_dir(), "sf0.001"), "item_attributes")
    large = read_table(spark, model_folder(), "item_attributes")
    assert estimated_bytes(large) > estimated_bytes(small.select(F.col("unit")))


def test_dated_version_lookup_never_shuffles_the_quotes(spark):
    from quotelens.operators.lookups import attach_preferred_version
    quotes = read_table(spark, model_folder(), "quotes").select("unit", "quote_id", "created_at", "country_code")
    dictionaries = read_table(spark, model_folder(), "dictionaries")
    df = attach_preferred_version(quotes, dictionaries, "com_exchange_rates")
    assert optimized(df).count("strategy=broadcast") == 1
    assert "SortMergeJoin" not in physical(df)


def test_reports_scan_the_attribute_table_once(spark):
    for job in (jobs.finance_summary_job, jobs.summary_matrix_job, jobs.item_detail_job, jobs.pricelist_detail_job,
                jobs.unit_finance_totals_job, jobs.pricelist_matrix_job, jobs.renewal_approvals_job, jobs.quote_price_change_job,
                jobs.quote_renewal_months_job, jobs.voice_revenue_forecast_job, jobs.collapse_quote_job, jobs.render_value_job):
        scans = [line for line in physical(job(spark, model_folder())).splitlines()
                 if "FileScan" in line and "item_attributes" in line]
        assert len(scans) == 1, job.__name__


def test_dated_rules_scan_the_dictionaries_a_few_times(spark):
    for job in (jobs.renewal_approvals_job, jobs.voice_revenue_forecast_job, jobs.dictionary_lookup_job):
        scans = [line for line in physical(job(spark, model_folder())).splitlines()
                 if "FileScan" in line and "/dictionar" in line]
        assert 2 <= len(scans) <= 6, job.__name__
