"""Nightly incremental load into the clean and quarantine tables."""

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from stayledger.bookings import ledger
from stayledger.bookings.cleaning import clean_bookings
from stayledger.bookings.flow import BookingFlow
from stayledger.bookings.pricing import apply_latest_fx_rates
from stayledger.bookings.validation import (
    DEFAULT_LIMITS,
    DUPLICATE_RULE,
    ValidationLimits,
    build_booking_rules,
    validate_bookings,
    get_rejection_reason,
)
from stayledger.functions.money import sum_money
from stayledger.functions.sql import with_columns, aliased_columns
from stayledger.operators.duplicates import flag_duplicates
from stayledger.operators.sizing import repartition_small_input
from stayledger.sinks.scratch import (
    checkpoint,
    releasing_stages,
    new_scratch_folder,
    stage,
)
from stayledger.sinks.store import Store

# Each nightly load includes all rows that landed before this hour on its load date.
CUTOFF_HOUR = 3
LOAD_LOG = "load_log"

_LOAD_DATE = f"date(landed_at + INTERVAL {24 - CUTOFF_HOUR} HOURS)"
_LOAD_ORDER = f"struct({_LOAD_DATE} AS load_date, row_id)"


@releasing_stages()
def load_nights(flow: BookingFlow, store: Store, until: date | None = None) -> None:
    """Load all rows not yet stored, up to and including load date ``until``, in one commit.

    Rows and the load log are committed atomically, so an interrupted run neither loses nor duplicates data. A load
    date can span several runs: a new row that precedes the stored first occurrence of its id supersedes it, and the
    log entries for the affected dates are recomputed.
    """
    ledger.check_ledger_ownership(store, "last_night")
    raw_df = flow.tables["raw_bookings"].where(
        f"landed_at < {_cutoff_timestamp(until)}" if until else "true"
    )
    rules = build_booking_rules(flow.limits)
    if LOAD_LOG not in store:
        validated_df = validate_bookings(
            clean_bookings(repartition_small_input(raw_df, "row_id")),
            flow.properties,
            rules,
            position=_LOAD_ORDER,
        )
        batch_df = stage(apply_latest_fx_rates(validated_df, flow.fx_rates))
        _commit_nightly_loads(store, batch_df, counted=batch_df)
        return

    new_df = stage(clean_bookings(_find_unloaded_rows(raw_df, store)))
    if new_df.isEmpty():
        return
    first_occurrences_df = stage(ledger.read_first_occurrences(store, new_df))
    dedup_keys_df = ledger.select_dedup_keys(new_df).unionByName(
        ledger.select_dedup_keys(first_occurrences_df)
    )
    batch_df = stage(
        apply_latest_fx_rates(
            validate_bookings(
                new_df,
                flow.properties,
                rules,
                position=_LOAD_ORDER,
                among=dedup_keys_df,
            ),
            flow.fx_rates,
        )
    )
    superseded_df = stage(
        flag_duplicates(
            first_occurrences_df, ["booking_id"], _LOAD_ORDER, dedup_keys_df
        ).where("is_repeat")
    )

    affected_predicate = _load_date_predicate(
        _collect_load_dates(
            new_df.select("landed_at").union(superseded_df.select("landed_at"))
        )
    )
    unchanged_df = (
        ledger.read_stored_rows(store)
        .where(affected_predicate)
        .join(superseded_df, "row_id", "left_anti")
    )
    duplicates_df = with_columns(
        superseded_df, rejection_reason=get_rejection_reason(DUPLICATE_RULE)
    )
    log_inputs = (
        df.select("landed_at", "rejection_reason", "revenue_zar")
        for df in (unchanged_df, duplicates_df, batch_df)
    )
    _commit_nightly_loads(
        store,
        batch_df,
        reduce(DataFrame.union, log_inputs),
        None if superseded_df.isEmpty() else superseded_df,
    )


def read_load_log(store: Store) -> DataFrame:
    """Return one row per load date, with a running total of rows added to the clean table.

    The log grows by only one row a day, so an unpartitioned window is safe.
    """
    return with_columns(
        store.read(LOAD_LOG), table_rows="sum(kept_rows) OVER (ORDER BY load_date)"
    )


def nightly_incremental_load(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    until: date | None = None,
    limits: ValidationLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Append all rows not yet loaded, through ``until`` or to the end of the data, and return the load log.

    Safe to run at any time. The next run picks up late-arriving rows, even for a load date that is already logged.
    """
    store = Store(spark, store_dir or new_scratch_folder(spark, "ledger"))
    load_nights(BookingFlow.open(spark, data_dir, limits), store, until)
    return read_load_log(store)


def _find_unloaded_rows(raw_df: DataFrame, store: Store) -> DataFrame:
    """Return the raw rows that are not yet in the store.

    Row ids are anti-joined from the last load date onward, since that date may have been only partially loaded.
    Earlier dates are checked by row count, and are anti-joined only if they have late-arriving rows.
    """
    if not (last_load_date := store.progress("last_night")):
        return raw_df
    pending_predicate = f"landed_at >= {_cutoff_timestamp(date.fromisoformat(last_load_date) - timedelta(1))}"
    earlier_df = raw_df.where(f"NOT {pending_predicate}")
    log_df = store.read(LOAD_LOG).where(f"load_date < '{last_load_date}'")
    if earlier_df.count() != log_df.selectExpr("coalesce(sum(raw_rows), 0)").first()[0]:
        counts_df = earlier_df.groupBy(*aliased_columns(load_date=_LOAD_DATE)).agg(
            *aliased_columns(raw_rows="count(*)")
        )
        changed_dates_df = counts_df.subtract(log_df.select(counts_df.columns))
        pending_predicate += f" OR {_load_date_predicate([row.load_date for row in changed_dates_df.collect()])}"
    return raw_df.where(pending_predicate).join(
        ledger.read_stored_rows(store).where(pending_predicate), "row_id", "left_anti"
    )


def _commit_nightly_loads(
    store: Store,
    batch_df: DataFrame,
    counted: DataFrame,
    superseded_df: DataFrame | None = None,
) -> None:
    """Store the validated ``batch_df`` and upsert the load log. ``counted`` must hold all rows for its load dates."""
    log_df = checkpoint(
        counted.groupBy(*aliased_columns(load_date=_LOAD_DATE)).agg(
            *aliased_columns(
                raw_rows="count(*)",
                kept_rows="count_if(rejection_reason IS NULL)",
                quarantined_rows="count(rejection_reason)",
                duplicate_rows=f"count_if({ledger.IS_DUPLICATE})",
                kept_revenue_zar=sum_money(
                    "if(rejection_reason IS NULL, revenue_zar, NULL)"
                ),
            )
        )
    )
    (max_load_date,) = log_df.selectExpr("string(max(load_date))").first()
    with store.commit(
        last_night=max(max_load_date or "", store.progress("last_night") or "")
    ) as commit:
        ledger.route_rows(commit, batch_df)
        if superseded_df is not None:
            ledger.quarantine_duplicates(commit, superseded_df)
        commit.upsert(LOAD_LOG, log_df, ["load_date"])


def _collect_load_dates(df: DataFrame) -> list[date]:
    return [
        load_date for (load_date,) in df.selectExpr(_LOAD_DATE).distinct().collect()
    ]


def _load_date_predicate(load_dates: list[date]) -> str:
    """Build a ``landed_at`` predicate for ``load_dates``, with a lower bound that lets scans skip older files."""
    if not load_dates:
        return "false"
    date_literals = ", ".join(f"DATE'{load_date}'" for load_date in load_dates)
    return f"(landed_at >= {_cutoff_timestamp(min(load_dates) - timedelta(1))} AND {_LOAD_DATE} IN ({date_literals}))"


def _cutoff_timestamp(load_date: date) -> str:
    return f"TIMESTAMP_NTZ'{load_date} {CUTOFF_HOUR:02d}:00:00'"
