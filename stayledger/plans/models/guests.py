"""Imputation of missing guest counts."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession

from stayledger.bookings.cleaning import CHANNELS, CURRENCIES
from stayledger.bookings.flow import BookingFlow
from stayledger.bookings.validation import (
    DEFAULT_LIMITS,
    MISSING_GUESTS_RULE,
    get_rejection_reason,
)
from stayledger.functions.sql import (
    with_columns,
    aliased_columns,
    filter_without_pushdown,
)
from stayledger.operators.joins import lookup
from stayledger.plans.models.features import (
    vectorize_features,
    feature_array,
    one_hot_encode,
    log_scale,
)
from stayledger.plans.reports.revenue import REPORT_YEAR
from stayledger.sinks.scratch import checkpoint

# Shrinkage strength: a property's mean residual gets 50% weight at this many bookings.
_PRIOR_ROWS = 8

# On a log scale, the currency indicators absorb the exchange rates.
_FEATURES = [
    log_scale("revenue / greatest(num_nights, 1)", 10, 200_000),
    log_scale("num_nights", 0, 30),
    *one_hot_encode("currency", CURRENCIES),
    *one_hot_encode("booking_channel", CHANNELS),
]


def estimate_missing_guests(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Estimate the guest count of bookings quarantined for lacking one, and of a valid holdout set from ``year`` on.

    The log guest count is regressed on the price, length of stay and channel of earlier bookings. Each prediction
    is then corrected by the property's mean residual, shrunk towards zero for properties with few bookings.
    """
    bookings = with_columns(
        BookingFlow.open(spark, data_dir).judged,
        row_role=f"""CASE
        WHEN rejection_reason = {get_rejection_reason(MISSING_GUESTS_RULE)} THEN 'missing'
        WHEN rejection_reason IS NULL AND num_guests >= 1 THEN if(year(check_in) < {year}, 'training', 'holdout')
    END""",
    )
    booking_columns = "row_id", "row_role", "num_guests"
    features_df = filter_without_pushdown(bookings, "row_role IS NOT NULL").selectExpr(
        *booking_columns,
        "property_id",
        "ln(num_guests) AS label",
        feature_array(_FEATURES),
    )
    dataset = vectorize_features(checkpoint(features_df))
    training_df = dataset.where("row_role = 'training'")
    scoring_df = dataset.where("row_role != 'training'")
    if training_df.isEmpty():
        return scoring_df.selectExpr(
            *booking_columns, "double(NULL) AS estimated_guests"
        )

    model = LinearRegression(solver="normal", regParam=1e-3).fit(training_df)
    corrections = (
        model.transform(training_df)
        .groupBy("property_id")
        .agg(
            *aliased_columns(
                correction=f"sum(label - prediction) / (count(*) + {_PRIOR_ROWS})"
            )
        )
    )
    estimate_expr = f"least(greatest(exp(prediction + coalesce(correction, 0)), 1), {DEFAULT_LIMITS.max_guests})"
    predictions = lookup(
        model.transform(scoring_df), corrections, "property_id", spread_by="row_id"
    )
    return predictions.selectExpr(
        *booking_columns, f"{estimate_expr} AS estimated_guests"
    )
