"""Detect duplicate booking ids across micro-batches.

An id's first occurrence is the row with the smallest ``row_id``, regardless of arrival order. ``dropDuplicates`` would
keep the first row to arrive and discard the rest. Instead, Spark's state store tracks each id's minimum ``row_id`` and
row count, so a batch only looks up its own ids, however long the stream has run.
"""

from pyspark.sql import DataFrame

from stayledger.functions.sql import with_columns, aliased_columns
from stayledger.operators.joins import count_keys, join_skewed
from stayledger.sinks.scratch import stage

_ID_HISTORY_COLUMNS = ("num_copies", "first_row_id")


def with_id_history(bookings: DataFrame) -> DataFrame:
    """Union a stream of cleaned bookings with one history row for each id in the batch seen more than once so far."""
    history = count_keys(bookings, ["booking_id"], first_row_id="min(row_id)").where(
        "num_copies > 1"
    )
    return bookings.unionByName(history, allowMissingColumns=True)


def flag_duplicate_bookings(batch: DataFrame) -> DataFrame:
    """Return the booking rows of a ``with_id_history`` batch, with duplicates flagged in ``is_repeat``."""
    bookings = batch.where("row_id IS NOT NULL").drop(*_ID_HISTORY_COLUMNS)
    history = batch.where("row_id IS NULL").select("booking_id", *_ID_HISTORY_COLUMNS)
    joined = join_skewed(
        bookings, history, ["booking_id"], "left", spread_by="row_id", counts=history
    )
    return with_columns(joined, is_repeat="coalesce(row_id > first_row_id, false)")


def find_out_of_order_ids(flagged: DataFrame) -> DataFrame | None:
    """Return the ids seen in an earlier batch whose smallest ``row_id`` is in this batch, or None if there are none."""
    out_of_order_expr = "NOT every(is_repeat) AND count(*) < max(num_copies)"
    flags_by_id = (
        flagged.where("num_copies > 1")
        .groupBy("booking_id")
        .agg(*aliased_columns(overtaken=out_of_order_expr))
    )
    ids = flags_by_id.where("overtaken").select("booking_id")
    return None if ids.isEmpty() else stage(ids)
