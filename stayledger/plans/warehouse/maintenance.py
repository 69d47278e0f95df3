"""Inspect a store's tables and compact them for faster reads."""

from pyspark.sql import DataFrame, SparkSession

from stayledger.sinks.store import Store


def stored_table(spark: SparkSession, store_dir: str, table: str) -> DataFrame:
    """Return the current rows of a stored table, such as clean, quarantine or current_bookings."""
    return Store(spark, store_dir).read(table)


def compact_table(spark: SparkSession, store_dir: str, table: str) -> DataFrame:
    """Compact a table built from many small loads into one directory and return its rows, which are unchanged."""
    store = Store(spark, store_dir)
    store.compact(table)
    return store.read(table)
