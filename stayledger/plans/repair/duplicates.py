"""Duplicate bookings: resends, amendments under the same id, and re-entries under a new id."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stayledger.bookings.cleaning import HAS_BOOKING_ID, clean_versions
from stayledger.bookings.flow import BookingFlow
from stayledger.bookings.schema import BOOKING_COLUMNS, RULE_COLUMNS, STAY_COLUMNS
from stayledger.bookings.validation import (
    DEFAULT_LIMITS,
    ValidationLimits,
    validate_without_duplicate_check,
)
from stayledger.bookings.versions import EXTRACT_ROW_ORDERING
from stayledger.functions.sql import with_columns, aliased_columns
from stayledger.operators.components import connected_components
from stayledger.operators.duplicates import keep_latest, find_duplicate_candidates
from stayledger.operators.joins import lookup, with_group_aggregates
from stayledger.sinks.scratch import checkpoint, stage


def dedup_keep_latest(
    spark: SparkSession, data_dir: str, limits: ValidationLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return the most recently updated row per booking id, rather than the first, with its rejection reason if any."""
    flow = BookingFlow.open(spark, data_dir)
    versions_df = clean_versions(flow.raw)
    latest_df = keep_latest(
        versions_df.selectExpr("booking_id", "row_id", "updated_at", *RULE_COLUMNS),
        ["booking_id"],
        EXTRACT_ROW_ORDERING,
        num_copies="count(*)",
        first_row_id="min(row_id)",
    )
    return validate_without_duplicate_check(
        latest_df, flow.properties, limits, source=versions_df
    ).selectExpr(
        "booking_id",
        "row_id",
        "updated_at",
        "revenue",
        "num_copies",
        "first_row_id",
        "rejection_reason",
    )


def duplicate_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each duplicated booking id with the columns that differ between its rows (none for an exact resend)."""
    cleaned_df = BookingFlow.open(spark, data_dir).cleaned
    compare_cols = sorted(set(BOOKING_COLUMNS) - {"booking_id"})
    duplicates_df = with_group_aggregates(
        cleaned_df, ["booking_id"], spread_by="row_id", only_repeated=True
    )
    diff_exprs = [
        f"if(min({name}) != max({name}) OR count({name}) NOT IN (0, count(*)), '{name}', NULL)"
        for name in compare_cols
    ]
    return duplicates_df.groupBy("booking_id").agg(
        *aliased_columns(
            num_copies="count(*)",
            num_files="count(DISTINCT file_id)",
            first_row_id="min(row_id)",
            num_versions=f"count(DISTINCT struct({', '.join(compare_cols)}))",
            differing_columns=f"concat_ws(',', {', '.join(diff_exprs)})",
        )
    )


def same_stay_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid bookings that duplicate an earlier stay under another id, double-counting its revenue."""
    priced_df = BookingFlow.open(spark, data_dir).where("created_at IS NOT NULL").priced
    bookings_df = stage(
        priced_df.selectExpr("row_id", "booking_id", "revenue_zar", *STAY_COLUMNS)
    )
    candidates_df = stage(
        find_duplicate_candidates(bookings_df, STAY_COLUMNS, "row_id")
    )
    original_aggs = {
        "original_row_id": "min(row_id)",
        "original_booking_id": "min_by(booking_id, row_id)",
    }
    stays_df = with_group_aggregates(
        candidates_df, STAY_COLUMNS, spread_by="row_id", **original_aggs
    )
    return stays_df.where("row_id > original_row_id").selectExpr(
        "row_id",
        "booking_id",
        "property_id",
        "revenue_zar",
        *original_aggs,
        "num_copies AS stay_rows",
    )


def resent_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return extracts with the same rows as an earlier one, in any order. These cause most bulk duplicates.

    Each extract is fingerprinted by its row count and the sums of two substrings of its rows' SHA-256 digests. The
    sums are partially aggregated map-side, so extracts of any size are compared without shuffling their rows.
    """
    flow = BookingFlow.open(spark, data_dir)
    digests_df = with_columns(
        flow.raw, digest=f"sha2(to_json(array({', '.join(BOOKING_COLUMNS)})), 256)"
    )
    checksum_aggs = {
        f"sum_{pos}": f"sum(CAST(conv(substr(digest, {pos}, 14), 16, 10) AS decimal(18, 0)))"
        for pos in (1, 33)
    }
    files_df = checkpoint(
        digests_df.groupBy("file_id").agg(
            *aliased_columns(
                first_row_id="min(row_id)",
                landed_at="min(landed_at)",
                num_rows="count(*)",
                **checksum_aggs,
            )
        )
    )
    fingerprint_cols = ["num_rows", *checksum_aggs]
    original_aggs = {
        f"original_{name}": f"min_by({name}, first_row_id)"
        for name in ("file_id", "landed_at")
    }
    duplicates_df = with_group_aggregates(
        files_df,
        fingerprint_cols,
        spread_by="file_id",
        only_repeated=True,
        **original_aggs,
    )
    resent_df = lookup(
        duplicates_df.where("file_id != original_file_id"),
        flow.source_systems,
        "file_id",
    )
    return resent_df.selectExpr(
        "file_id", "source_system", "landed_at", "num_rows", *original_aggs
    )


def duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster rows that represent the same booking, linked transitively by a shared id or an identical stay.

    Rows are never compared pairwise. Each points to the first row of its id and the first row of its stay, with an
    edge only where those differ. This keeps the graph far smaller than the table, even for a heavily skewed id.
    """
    linked_df = stage(
        _find_linked_duplicates(BookingFlow.open(spark, data_dir).cleaned)
    )
    components_df = connected_components(linked_df, "node", "first_of_stay")
    members_df = with_columns(
        lookup(linked_df, components_df, "node", spread_by="row_id"),
        cluster_id="coalesce(root, node)",
    )
    size_aggs = {
        "cluster_rows": "count(*)",
        "cluster_booking_ids": "count_if(brings_new_id)",
    }
    clusters_df = with_group_aggregates(
        members_df, ["cluster_id"], spread_by="row_id", **size_aggs
    )
    return clusters_df.selectExpr("row_id", "booking_id", "cluster_id", *size_aggs)


def _find_linked_duplicates(cleaned_df: DataFrame) -> DataFrame:
    """Return rows that share a booking id or a stay with another row, each with its graph ``node``."""
    bookings_df = checkpoint(
        cleaned_df.selectExpr("row_id", "booking_id", *STAY_COLUMNS)
    )
    candidates_df = checkpoint(
        find_duplicate_candidates(
            bookings_df.dropna(subset=STAY_COLUMNS), STAY_COLUMNS, "row_id"
        )
    )

    def link_to_first_row(
        df: DataFrame, keys: Sequence[str], output_col: str
    ) -> DataFrame:
        linked_df = with_group_aggregates(
            df,
            keys,
            spread_by="row_id",
            only_repeated=True,
            **{output_col: "min(row_id)"},
        )
        return linked_df.select("row_id", "booking_id", output_col)

    id_links_df = link_to_first_row(
        bookings_df.where(HAS_BOOKING_ID), ["booking_id"], "first_of_id"
    )
    links_df = id_links_df.unionByName(
        link_to_first_row(candidates_df, STAY_COLUMNS, "first_of_stay"),
        allowMissingColumns=True,
    )
    return links_df.groupBy("row_id", "booking_id").agg(
        *aliased_columns(
            node="coalesce(min(first_of_id), min(first_of_stay))",
            first_of_stay="min(first_of_stay)",
            brings_new_id=f"{HAS_BOOKING_ID} AND row_id = coalesce(min(first_of_id), row_id)",
        )
    )
