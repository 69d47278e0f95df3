"""Helpers for filtering and updating document rows while preserving their other columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.operators.sizing import fits_broadcast_by_count


def join_by_id(df: DataFrame, lookup_df: DataFrame, how: str = "inner") -> DataFrame:
    """Join a materialised numeric table on ``doc_id``, broadcasting it if small to avoid shuffling the wide rows."""
    joined_df = df.join(
        F.broadcast(lookup_df) if fits_broadcast_by_count(lookup_df) else lookup_df,
        "doc_id",
        how,
    )
    return joined_df.to(df.schema) if how in ("left_semi", "left_anti") else joined_df


def with_text(df: DataFrame, struct_col: str, new_text_col: str) -> DataFrame:
    """Unpack ``struct_col``, updating ``text`` and ``n_chars`` (if present) where ``new_text_col`` is non-null."""
    updates = {"text": F.col(new_text_col), "n_chars": F.length(new_text_col)}
    columns = []
    for field in df.schema[struct_col].dataType:
        original = F.col(struct_col)[field.name]
        value = (
            F.coalesce(updates[field.name].cast(field.dataType), original)
            if field.name in updates
            else original
        )
        columns.append(value.alias(field.name))
    return df.select(*columns)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name
