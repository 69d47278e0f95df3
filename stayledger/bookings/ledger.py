"""The stored ``clean`` and ``quarantine`` tables, which together contain every ingested row exactly once.

Either the nightly load or the streaming ingest populates them, and the recovery job moves rows between them.
"""

from pyspark.sql import DataFrame

from stayledger.bookings.cleaning import UNKNOWN_CHANNEL
from stayledger.bookings.outputs import kept_rows
from stayledger.bookings.schema import BOOKING_COLUMNS, OPTIONAL_BOOKING_COLUMNS
from stayledger.bookings.validation import DUPLICATE_RULE, get_rejection_reason
from stayledger.functions.sql import with_columns, literal
from stayledger.sinks.store import Commit, Store

CLEAN_TABLE = "clean"
QUARANTINE_TABLE = "quarantine"

ROW_COLUMNS = (
    "row_id",
    "file_id",
    "landed_at",
    *BOOKING_COLUMNS,
    *OPTIONAL_BOOKING_COLUMNS,
)
IS_DUPLICATE = f"(rejection_reason <=> {get_rejection_reason(DUPLICATE_RULE)})"


def check_ledger_ownership(store: Store, progress_key: str) -> None:
    """Raise if another job populated the tables: without its own progress marker, a loader would re-ingest their rows."""
    if CLEAN_TABLE in store and store.progress(progress_key) is None:
        raise ValueError(f"The store at {store.root} was filled by a different job")


def to_clean_rows(validated_df: DataFrame) -> DataFrame:
    """Return the priced rows that passed validation, in the clean table's schema."""
    return kept_rows(validated_df).selectExpr(
        *ROW_COLUMNS, "num_nights", "fx_rate_to_zar", "revenue_zar"
    )


def to_quarantine_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation, in the quarantine table's schema."""
    return validated_df.where("rejection_reason IS NOT NULL").select(
        *ROW_COLUMNS, "rejection_reason"
    )


def route_rows(commit: Commit, validated_df: DataFrame) -> None:
    """Append each validated and priced row to either the clean or the quarantine table."""
    commit.append(CLEAN_TABLE, to_clean_rows(validated_df))
    commit.append(QUARANTINE_TABLE, to_quarantine_rows(validated_df))


def select_dedup_keys(df: DataFrame) -> DataFrame:
    """Select only the columns that determine the first occurrence of a booking id."""
    return df.selectExpr("booking_id", "row_id", "landed_at")


def read_stored_rows(store: Store, matching: DataFrame | None = None) -> DataFrame:
    """Union both tables, optionally filtered by ``matching``. Clean rows have a null ``rejection_reason``."""
    return store.read(CLEAN_TABLE, matching).unionByName(
        store.read(QUARANTINE_TABLE, matching), allowMissingColumns=True
    )


def read_first_occurrences(store: Store, incoming_df: DataFrame) -> DataFrame:
    """Read the stored first occurrence, valid or quarantined, of each booking id in ``incoming_df``."""
    return read_stored_rows(store, incoming_df.select("booking_id")).where(
        f"NOT {IS_DUPLICATE}"
    )


def to_cleaned_schema(stored_df: DataFrame) -> DataFrame:
    """Convert stored rows back to their cleaned, pre-validation form."""
    return with_columns(
        stored_df,
        booking_channel=f"nullif(booking_channel, {literal(UNKNOWN_CHANNEL)})",
    ).select(*ROW_COLUMNS)


def quarantine_duplicates(commit: Commit, superseded_df: DataFrame) -> None:
    """Quarantine stored rows as duplicates after an earlier occurrence of their booking id arrives."""
    commit.remove(CLEAN_TABLE, superseded_df.select("row_id"))
    commit.upsert(
        QUARANTINE_TABLE,
        with_columns(
            to_cleaned_schema(superseded_df),
            rejection_reason=get_rejection_reason(DUPLICATE_RULE),
        ),
        ["row_id"],
    )
