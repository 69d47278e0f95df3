"""Feature engineering helpers for the MLlib booking models."""

from collections.abc import Iterable, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.functions.dates import calendar_days
from stayledger.functions.sql import literal

LEAD_DAYS = calendar_days("created_at", "check_in")


def log_scale(expr: str, lower: float, upper: float) -> str:
    """Clip ``expr`` to the given bounds and apply ``log1p``, so that a data entry error cannot skew a fit."""
    return f"log1p(CASE WHEN {expr} < {lower} THEN {lower} WHEN {expr} > {upper} THEN {upper} ELSE {expr} END)"


def impute_with_indicator(expr: str, typical: float) -> list[str]:
    """Return two features: ``expr`` with nulls replaced by ``typical``, and a missing-value indicator."""
    return [f"coalesce({expr}, {typical})", f"{expr} IS NULL"]


def one_hot_encode(column: str, categories: Iterable[str]) -> list[str]:
    """Return one indicator expression per category."""
    return [f"{column} <=> {literal(category)}" for category in categories]


def feature_array(features: Sequence[str]) -> str:
    """Build an expression that casts the features to double and assembles them into the array column ``features``."""
    return (
        "array("
        + ", ".join(f"double({feature})" for feature in features)
        + ") AS features"
    )


def vectorize_features(df: DataFrame) -> DataFrame:
    """Convert the array column ``features`` to an MLlib vector."""
    return df.withColumn("features", array_to_vector(F.col("features")))
