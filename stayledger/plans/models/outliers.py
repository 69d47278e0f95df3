"""Detection of price outliers and anomalous bookings that fixed rules cannot catch."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from stayledger.bookings.flow import BookingFlow
from stayledger.functions.dates import calendar_days
from stayledger.functions.sql import with_columns, literals, filter_without_pushdown
from stayledger.operators.clipping import sigma_clip
from stayledger.operators.joins import with_group_aggregates
from stayledger.plans.models.features import LEAD_DAYS
from stayledger.sinks.scratch import checkpoint, stage

# With five normally distributed features, 1 in 10,000 bookings exceeds this Mahalanobis distance.
ANOMALY_DISTANCE = 5.07

# Shrinkage strength: a property's own mean gets 50% weight at this many bookings.
_PRIOR_ROWS = 2

_LOG_PRICE = (
    f"(ln(revenue) - ln(greatest({calendar_days('check_in', 'check_out')}, 1)))"
)

# Features are log-scaled (signed where values can be negative), so a tenfold error counts equally at any magnitude.
_FEATURES = {
    "price": _LOG_PRICE,
    "rate_gap": f"ln(room_rate) - {_LOG_PRICE}",
    "nights": "asinh(num_nights)",
    "guests": "signum(num_guests) * log1p(abs(num_guests))",
    "lead_time": "asinh(lead_days)",
}


def room_rate_outlier_clipping(
    spark: SparkSession, data_dir: str, deviations: float = 3.0, max_passes: int = 10
) -> DataFrame:
    """Estimate each property's typical room rate and plausible range in ZAR using iterative sigma clipping."""
    bookings = filter_without_pushdown(
        BookingFlow.open(spark, data_dir).priced, "room_rate > 0 AND fx_rate_to_zar > 0"
    )
    clipped_stats = sigma_clip(
        bookings,
        "property_id",
        "ln(room_rate) + ln(fx_rate_to_zar)",
        deviations,
        max_passes,
    )
    return clipped_stats.selectExpr(
        "property_id",
        "num_rows",
        "num_outliers",
        "num_passes AS num_rounds",
        "exp(mean) AS typical_rate_zar",
        f"exp(mean - {deviations} * deviation) AS low_rate_zar",
        f"exp(mean + {deviations} * deviation) AS high_rate_zar",
    )


def booking_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid booking for anomalies across nightly price, length of stay, guest count and lead time.

    The gap between the stated room rate and the price paid is also a feature, to catch a misplaced digit in either.
    ``anomaly_score`` is the Mahalanobis distance from the property's baseline, so an unusual combination of
    ordinary values also scores high. ``main_factor`` is the feature with the largest absolute z-score.
    """
    booking_columns = (
        "row_id",
        "booking_id",
        "property_id",
        "currency",
        "revenue",
        "num_nights",
        "num_guests",
        "lead_days",
    )
    valid_df = with_columns(BookingFlow.open(spark, data_dir).kept, lead_days=LEAD_DAYS)
    residuals = checkpoint(
        _compute_residuals(
            stage(
                with_columns(valid_df, **_FEATURES).selectExpr(
                    *booking_columns, *_FEATURES
                )
            )
        )
    )

    covariance = _compute_regularised_covariance(residuals)
    whitening = np.linalg.inv(np.linalg.cholesky(covariance))
    whitened_exprs = [
        " + ".join(f"{weight:.12e} * {name}" for weight, name in zip(row, _FEATURES))
        for row in whitening
    ]
    z_scores = [
        f"abs({name}) / {stddev:.12e}"
        for name, stddev in zip(_FEATURES, np.sqrt(covariance.diagonal()))
    ]
    scored = with_columns(
        residuals,
        anomaly_score="sqrt("
        + " + ".join(f"pow({expr}, 2)" for expr in whitened_exprs)
        + ")",
        alone=f"array({', '.join(z_scores)})",
    )
    return scored.selectExpr(
        *booking_columns,
        "anomaly_score",
        f"element_at(array({literals(_FEATURES)}), int(array_position(alone, array_max(alone)))) AS main_factor",
        f"anomaly_score > {ANOMALY_DISTANCE} AS is_anomaly",
    )


def _compute_residuals(df: DataFrame) -> DataFrame:
    """Centre each feature on its currency mean and then its shrunk property mean, filling missing values with 0.

    Comparing within a currency needs no exchange rate, so bookings without a usable one are scored too.
    """
    for key, prior_rows in (("currency", 0), ("property_id", _PRIOR_ROWS)):
        mean_aggs = {
            f"usual_{name}": f"try_divide(sum({name}), count({name}) + {prior_rows})"
            for name in _FEATURES
        }
        with_means = with_group_aggregates(df, [key], spread_by="row_id", **mean_aggs)
        df = with_columns(
            with_means, **{name: f"{name} - usual_{name}" for name in _FEATURES}
        ).drop("num_copies", *mean_aggs)
    return df.fillna(0.0, list(_FEATURES))


def _compute_regularised_covariance(residuals: DataFrame) -> np.ndarray:
    """Compute the feature covariance matrix, with a small ridge term to keep it invertible if a feature is constant."""
    covariance_exprs = ", ".join(
        f"coalesce(avg({left} * {right}), 0)"
        for left in _FEATURES
        for right in _FEATURES
    )
    (entries,) = residuals.selectExpr(f"array({covariance_exprs})").first()
    return np.reshape(entries, (len(_FEATURES), -1)) + 1e-6 * np.eye(len(_FEATURES))
