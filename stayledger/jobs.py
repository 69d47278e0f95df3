"""Job registry. Each job takes the SparkSession first, then its paths and settings, and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from stayledger.plans.batch import accounting, clients, run, stages, staging
from stayledger.plans.intake import profiling, uploads
from stayledger.plans.models import channel, forecast, guests, outliers, segments
from stayledger.plans.quality import audit, gate, limits, quarantine, rules
from stayledger.plans.repair import dates, duplicates, revalidation, values
from stayledger.plans.reports import breakdowns, revenue, sql_session, stays
from stayledger.plans.warehouse import (
    changes,
    load,
    maintenance,
    nightly,
    recovery,
    restatement,
)
from stayledger.streaming import (
    change_feed,
    extracts,
    late_properties,
    quarantine_rate,
    workbooks,
)

Job = Callable[..., DataFrame]

JOBS_BY_TOPIC: dict[str, tuple[Job, ...]] = {
    "Batch run": (
        run.booking_batch_run,
        run.xlsx_folder_run,
        run.workbook_batch_run,
        run.csv_batch_run,
        clients.client_folder_runs,
        clients.xlsx_client_runs,
        staging.staging_run_comparison,
        run.quarantine_export,
        run.quality_summary,
        stages.clean_bookings,
        stages.clean_properties,
        stages.clean_fx_rates,
        stages.validate_bookings,
        stages.convert_revenue,
        stages.fx_rate_at_booking_date,
        accounting.stage_row_counts,
        accounting.currencies_in_use,
    ),
    "Reports": (
        revenue.top_properties_by_revenue,
        revenue.monthly_revenue_trend,
        revenue.channel_summary,
        revenue.property_rank_in_country,
        sql_session.report_session_from_csv,
        sql_session.report_on_published,
        sql_session.query_published,
        breakdowns.revenue_rollup,
        breakdowns.revenue_year_over_year,
        breakdowns.channel_mix_by_country,
        stays.property_month_occupancy,
        stays.overbooked_periods,
        stays.booking_pace,
        stays.approx_stay_quantiles,
    ),
    "Intake and profiling": (
        uploads.workbook_intake_check,
        uploads.workbook_ingest,
        uploads.csv_extract_ingest,
        uploads.csv_type_inference,
        profiling.raw_column_profile,
        profiling.values_lost_in_cleaning,
        profiling.date_formats_by_source,
        profiling.approx_distinct_keys,
        profiling.approx_frequent_values,
    ),
    "Quality": (
        audit.quality_audit_all_rows,
        audit.audit_published_run,
        audit.audit_published_files,
        audit.audit_alerts_per_load,
        gate.schema_tests_gate,
        gate.extract_row_count_assertions,
        quarantine.quarantine_rate_alerts,
        quarantine.quarantine_daily_dashboard,
        quarantine.quarantine_review_sample,
        rules.rule_hit_counts,
        rules.rule_overlaps,
        limits.threshold_sensitivity,
        limits.suggest_property_limits,
        limits.validate_with_property_limits,
    ),
    "Repair": (
        dates.recover_unparsed_dates,
        dates.day_month_swap_repair,
        values.orphan_property_ids,
        values.repeated_property_listings,
        values.revenue_rate_mismatches,
        duplicates.dedup_keep_latest,
        duplicates.duplicate_id_conflicts,
        duplicates.same_stay_duplicates,
        duplicates.resent_extracts,
        duplicates.duplicate_clusters,
        revalidation.repair_and_revalidate,
    ),
    "Stored tables": (
        load.warehouse_load,
        nightly.nightly_incremental_load,
        changes.booking_upsert,
        changes.booking_version_history,
        recovery.quarantine_recovery,
        restatement.fx_restatement_backfill,
        maintenance.stored_table,
        maintenance.compact_table,
    ),
    "Streams": (
        extracts.stream_file_arrival_load,
        workbooks.stream_workbook_arrivals,
        quarantine_rate.stream_quarantine_rate,
        change_feed.stream_latest_booking_state,
        change_feed.stream_amended_monthly_revenue,
        late_properties.stream_late_property_release,
    ),
    "Models": (
        channel.predict_booking_channel,
        guests.estimate_missing_guests,
        forecast.forecast_monthly_revenue,
        segments.property_segments,
        outliers.room_rate_outlier_clipping,
        outliers.booking_anomaly_scores,
    ),
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_TOPIC.values() for job in jobs
}
