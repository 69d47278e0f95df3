"""Streaming jobs for the change feed, which can contain late, out-of-order and duplicate messages."""

from pyspark.sql import DataFrame, SparkSession

from stayledger.bookings.cleaning import HAS_BOOKING_ID, clean_versions
from stayledger.bookings.flow import BookingFlow
from stayledger.bookings.pricing import apply_latest_fx_rates
from stayledger.bookings.schema import BOOKING_UPDATES_SCHEMA
from stayledger.bookings.validation import validate_without_duplicate_check
from stayledger.bookings.versions import (
    VERSION_ORDERING,
    get_latest_extract_versions,
    get_change_feed_versions,
)
from stayledger.functions.dates import month_start
from stayledger.functions.sql import aliased_columns
from stayledger.operators.duplicates import keep_latest, get_rows_to_upsert
from stayledger.sinks.scratch import checkpoint, new_scratch_folder
from stayledger.sinks.store import Commit, Store
from stayledger.streaming.runner import read_file_stream, consume

LATEST_VERSIONS = "latest_versions"
CONTRIBUTIONS = "revenue_contributions"
MONTHLY_REVENUE = "monthly_revenue"

LATE_AFTER_HOURS = 24


def track_latest_versions(stream: DataFrame, store: Store) -> None:
    """Upsert each booking's latest version with its total and late update counts.

    Deduplication and aggregation use Spark's state store, so a batch only processes the bookings it updates.
    """
    version_columns = (
        "booking_id",
        "update_id",
        "updated_at",
        "property_id",
        "check_in",
        "check_out",
        "currency",
        "revenue",
    )
    late_expr = f"landed_at > updated_at + INTERVAL {LATE_AFTER_HOURS} HOURS AS late"
    messages = (
        clean_versions(stream)
        .where(HAS_BOOKING_ID)
        .selectExpr(*version_columns, late_expr)
        .dropDuplicates(["update_id"])
    )
    count_exprs = {"num_updates": "count(*)", "late_updates": "count_if(late)"}
    latest = keep_latest(
        messages, ["booking_id"], VERSION_ORDERING, **count_exprs
    ).drop("late")
    consume(
        latest,
        store,
        "latest_versions",
        lambda batch, commit: commit.upsert(LATEST_VERSIONS, batch, ["booking_id"]),
    )


def track_monthly_revenue(stream: DataFrame, flow: BookingFlow, store: Store) -> None:
    """Incrementally maintain revenue per check-in month, initialised from the extracts in ``flow``.

    Each booking's contribution is stored. When a newer version arrives, the old contribution is subtracted
    from its month and the new one is added, so unchanged bookings are never re-aggregated.
    """
    if CONTRIBUTIONS not in store:
        initial_contributions = checkpoint(
            _compute_contributions(
                get_latest_extract_versions(flow.raw), flow, source=flow.cleaned
            )
        )
        with store.commit() as commit:
            commit.replace(CONTRIBUTIONS, initial_contributions)
            commit.replace(
                MONTHLY_REVENUE,
                _aggregate_monthly_totals(_entries(initial_contributions, +1)),
            )

    def apply_batch(batch: DataFrame, commit: Commit) -> None:
        incoming = checkpoint(
            _compute_contributions(get_change_feed_versions(batch), flow)
        )
        existing = store.read(CONTRIBUTIONS, matching=incoming.select("booking_id"))
        upserts = checkpoint(
            get_rows_to_upsert(existing, incoming, ["booking_id"], VERSION_ORDERING)
        )
        deltas = _entries(upserts, +1).unionByName(
            _entries(upserts.select("previous.*"), -1)
        )
        running_totals = store.read(MONTHLY_REVENUE).selectExpr(
            "check_in_month", "inline(sums)"
        )
        commit.upsert(CONTRIBUTIONS, upserts.drop("previous"), ["booking_id"])
        commit.replace(
            MONTHLY_REVENUE,
            _aggregate_monthly_totals(running_totals.unionByName(deltas)),
        )

    consume(stream, store, "monthly_revenue", apply_batch)


def stream_latest_booking_state(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Consume the change feed and return the latest stored version of each booking in it."""
    store = Store(spark, store_dir or new_scratch_folder(spark, "latest"))
    track_latest_versions(
        read_file_stream(
            spark, data_dir, "booking_updates", BOOKING_UPDATES_SCHEMA, landing_dir
        ),
        store,
    )
    return store.read(LATEST_VERSIONS)


def stream_amended_monthly_revenue(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Consume the change feed and return monthly revenue with all date, price and validity amendments applied."""
    store = Store(spark, store_dir or new_scratch_folder(spark, "trend"))
    stream = read_file_stream(
        spark, data_dir, "booking_updates", BOOKING_UPDATES_SCHEMA, landing_dir
    )
    track_monthly_revenue(stream, BookingFlow.open(spark, data_dir), store)
    return store.read(MONTHLY_REVENUE).drop("sums")


def _compute_contributions(
    versions: DataFrame, flow: BookingFlow, source: DataFrame | None = None
) -> DataFrame:
    """Return the check-in month and ZAR revenue of each version. The month is null for invalid versions."""
    priced = apply_latest_fx_rates(
        validate_without_duplicate_check(
            versions, flow.properties, flow.limits, source
        ),
        flow.fx_rates,
    )
    month_expr = f"if(rejection_reason IS NULL, {month_start('check_in')}, NULL) AS check_in_month"
    return priced.selectExpr("booking_id", *VERSION_ORDERING, month_expr, "revenue_zar")


def _entries(contributions: DataFrame, sign: int) -> DataFrame:
    """Convert contributions to deltas for the monthly totals. ``sign`` is +1 to add them or -1 to retract them.

    An extreme outlier would permanently cost a floating-point total its cent precision, even after a correction. Amounts
    of ten billion or more are therefore summed in separate ``magnitude`` buckets, which are dropped once empty.
    """
    return contributions.where("check_in_month IS NOT NULL").selectExpr(
        "check_in_month",
        "greatest(floor(log10(abs(revenue_zar))), 9) AS magnitude",
        f"{sign} AS bookings",
        f"if(update_id IS NULL, 0, {sign}) AS amended",
        f"if(revenue_zar IS NULL, 0, {sign}) AS priced",
        f"{sign} * rint(revenue_zar * 100) AS cents",
    )


def _aggregate_monthly_totals(deltas: DataFrame) -> DataFrame:
    """Aggregate deltas into the monthly report columns, plus the running ``sums`` used as state by the next batch."""
    measures = {
        name: f"sum({name})" for name in ("bookings", "amended", "priced", "cents")
    }
    bucket_totals = (
        deltas.groupBy("check_in_month", "magnitude")
        .agg(*aliased_columns(**measures))
        .where("bookings > 0")
    )
    return bucket_totals.groupBy("check_in_month").agg(
        *aliased_columns(
            num_bookings="sum(bookings)",
            amended_bookings="sum(amended)",
            total_revenue_zar="sum(cents) FILTER (WHERE priced > 0) / 100",
            sums=f"collect_list(struct(magnitude, {', '.join(measures)}))",
        )
    )
