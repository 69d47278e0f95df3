"""Test physical plan properties that affect scalability: scans, shuffles, broadcasts and skew handling."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame

from stayledger.bookings.flow import BookingFlow
from stayledger.bookings.validation import with_listings
from stayledger.jobs import JOBS
from stayledger.operators.joins import count_keys, join_null_safe, join_skewed
from stayledger.operators.sketches import find_frequent_values
from stayledger.plans.reports.revenue import revenue_by_month
from stayledger.session import apply_runtime_settings
from stayledger.sinks.scratch import stage
from tests.support.compare import assert_matches_job_sql
from tests.support.inputs import write_tables
from tests.support.metrics import capture_plans, rows_shuffled, capture_stage_metrics

# Reproduce terabyte-scale shuffle and skew behaviour on kilobytes of test data.
NO_BROADCAST_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
}


def get_executed_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_scanned_columns(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: struct<(.*?)>", plan)
    ]


@pytest.fixture(autouse=True)
def whole_plan_texts(settings):
    settings({"spark.sql.maxMetadataStringLength": "10000"})


@pytest.mark.parametrize(
    "job",
    [
        "top_properties_by_revenue",
        "fx_rate_at_booking_date",
        "threshold_sensitivity",
        "csv_extract_ingest",
    ],
)
def test_core_jobs_avoid_python_udfs_booking_windows_and_cross_joins(
    spark, tiny_dir, job
):
    plan = get_executed_plan(JOBS[job](spark, tiny_dir))
    assert not re.search(
        "Python|Arrow|CartesianProduct|NestedLoop|windowspecdefinition.booking_id", plan
    )


def test_scans_prune_unused_columns(spark, tiny_dir):
    scans = get_scanned_columns(
        get_executed_plan(JOBS["top_properties_by_revenue"](spark, tiny_dir))
    )
    assert sorted((scan for scan in scans if "booking_id" in scan), key=len) == [
        {"row_id", "booking_id"},
        {
            "row_id",
            "booking_id",
            "property_id",
            "check_in",
            "check_out",
            "num_guests",
            "currency",
            "revenue",
        },
    ]


@pytest.mark.parametrize(
    "job", ["quality_audit_all_rows", "raw_column_profile", "approx_distinct_keys"]
)
def test_audits_and_profiles_scan_bookings_once(spark, tiny_dir, job):
    scans = get_scanned_columns(get_executed_plan(JOBS[job](spark, tiny_dir)))
    assert sum("booking_id" in scan for scan in scans) == 1


def test_date_filter_does_not_reparse_dates(spark, tiny_dir):
    plan = get_executed_plan(JOBS["monthly_revenue_trend"](spark, tiny_dir))
    assert plan.count("try_cast") == get_executed_plan(
        JOBS["channel_summary"](spark, tiny_dir)
    ).count("try_cast")


def test_report_year_filter_is_pushed_down_to_staged_table_scan(spark, tiny_dir):
    plan = get_executed_plan(
        revenue_by_month(stage(BookingFlow.open(spark, tiny_dir).modelled), 2025)
    )
    assert re.search(
        r"PushedFilters: \[.*GreaterThanOrEqual\(check_in,2025-01-01.*LessThan\(check_in,2026",
        plan,
    )


def test_broadcast_is_forced_only_for_fx_rates_and_hot_keys(spark, tiny_dir, settings):
    settings(NO_BROADCAST_SETTINGS)
    plan = (
        BookingFlow.open(spark, tiny_dir)
        .modelled._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    broadcasts = re.findall(r"BroadcastExchange .*\n\W*(.*)", plan)
    assert broadcasts
    for build_side in broadcasts:
        assert " AS _ways#" in build_side or build_side.startswith(
            "HashAggregate(keys=[currency"
        )


@pytest.mark.parametrize(
    "hot", [{"booking_id": None}, {"booking_id": "TBA"}, {"property_id": "P1"}]
)
def test_hot_key_is_split_across_tasks(spark, tmp_path, settings, hot):
    bookings = [
        {"property_id": f"P{n % 2000}"} | (hot if n % 3 == 0 else {})
        for n in range(60_000)
    ]
    properties = [{"property_id": f"P{n}"} for n in range(1500)]
    data_dir = write_tables(tmp_path, raw_bookings=bookings, raw_properties=properties)
    settings(NO_BROADCAST_SETTINGS)

    flow = BookingFlow.open(spark, data_dir)
    for joined_df in (
        with_listings(flow.cleaned, flow.properties),
        flow.judged,
        flow.modelled,
    ):
        rows_per_task = Counter(
            row.task
            for row in joined_df.selectExpr("spark_partition_id() AS task").collect()
        )
        assert max(rows_per_task.values()) < 6000
    assert_matches_job_sql(
        flow.judged.select("row_id", "booking_id", "rejection_reason"),
        "validate_bookings",
        data_dir,
    )


@pytest.mark.parametrize(
    "job", ["booking_batch_run", "warehouse_load", "schema_tests_gate"]
)
def test_full_run_scans_bookings_twice_and_joins_properties_once(
    spark, tiny_dir, settings, job
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plans = capture_plans(spark, lambda: JOBS[job](spark, tiny_dir).collect())
    assert len(re.findall(r"FileScan .*raw_bookings", plans)) == 2
    assert len(re.findall(r"SortMergeJoin.* \[coalesce\(property_id", plans)) == 1


def test_report_session_parses_published_bookings_once(spark, tiny_dir):
    plans = capture_plans(
        spark, lambda: JOBS["report_session_from_csv"](spark, tiny_dir).collect()
    )
    assert len(re.findall(r"FileScan csv .*bookings_clean", plans)) == 1


def test_dashboard_adds_no_booking_shuffle_beyond_validation(spark, tmp_path, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    data_dir = write_tables(tmp_path, raw_bookings=[{}, {"revenue": None}] * 2_000)
    validation_shuffle, dashboard_shuffle = (
        rows_shuffled(spark, lambda job=job: JOBS[job](spark, data_dir).collect())
        for job in ("validate_bookings", "quarantine_daily_dashboard")
    )
    assert dashboard_shuffle < validation_shuffle + 200


def test_find_frequent_values_preserves_scan_parallelism(spark):
    df = spark.range(3_000, numPartitions=300).selectExpr("string(id % 3) AS cell")
    stages = capture_stage_metrics(
        spark, find_frequent_values(df, ["cell"], 10).collect
    )
    assert [stage.tasks for stage in stages if stage.rows_read] == [300, 300]


def test_hundreds_of_hot_keys_are_all_salted(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "600",
        }
    )
    fact_df = spark.range(120_000, numPartitions=2).selectExpr("id", "id % 300 AS key")
    keys_df = spark.range(300).toDF("key")
    stages = capture_stage_metrics(
        spark, join_skewed(fact_df, keys_df, ["key"], spread_by="id").count
    )
    assert 4 * 300 in [stage.rows_shuffled for stage in stages]


def test_aqe_splits_skewed_join_with_aggregate(spark, settings):
    settings(NO_BROADCAST_SETTINGS)
    skewed_df = spark.range(60_000, numPartitions=16).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    assert "skew=true" in get_executed_plan(
        join_null_safe(skewed_df, count_keys(skewed_df, ["key"]), ["key"], "left")
    )


def test_runtime_settings_do_not_override_explicit_config(spark, settings):
    settings({"spark.sql.adaptive.forceOptimizeSkewedJoin": "false"})
    assert (
        apply_runtime_settings(spark).conf.get(
            "spark.sql.adaptive.forceOptimizeSkewedJoin"
        )
        == "false"
    )
