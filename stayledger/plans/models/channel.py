"""Booking channel classification."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from stayledger.bookings.cleaning import CHANNELS, CURRENCIES
from stayledger.bookings.flow import BookingFlow
from stayledger.functions.sql import literals
from stayledger.plans.models.features import (
    LEAD_DAYS,
    vectorize_features,
    feature_array,
    one_hot_encode,
    log_scale,
    impute_with_indicator,
)
from stayledger.plans.reports.revenue import REPORT_YEAR
from stayledger.sinks.scratch import checkpoint

_FEATURES = [
    *impute_with_indicator(log_scale(LEAD_DAYS, 0, 730), typical=3),
    *impute_with_indicator(
        log_scale("room_rate * fx_rate_to_zar", 100, 200_000), typical=8.5
    ),
    log_scale("num_nights", 0, 30),
    log_scale("num_guests", 1, 15),
    *one_hot_encode("currency", CURRENCIES),
]


def predict_booking_channel(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Predict the channel, with its probability, for bookings labelled Unknown and all bookings from ``year`` on.

    A multinomial logistic regression is trained on earlier bookings with a known channel, using lead time, price,
    length of stay, guest count and currency as features. Later bookings are a holdout set for measuring accuracy.
    """
    channel_array = f"array({literals(CHANNELS)})"
    booking_columns = "row_id", "booking_channel"
    label_expr = f"if(year(check_in) < {year}, nullif(array_position({channel_array}, booking_channel), 0) - 1, NULL) AS label"
    features_df = BookingFlow.open(spark, data_dir).priced.selectExpr(
        *booking_columns, label_expr, feature_array(_FEATURES)
    )
    dataset = vectorize_features(checkpoint(features_df))
    training_df = dataset.where("label IS NOT NULL")
    scoring_df = dataset.where("label IS NULL")
    if training_df.isEmpty():
        return scoring_df.selectExpr(
            *booking_columns,
            "string(NULL) AS predicted_channel",
            "double(NULL) AS confidence",
        )

    model = LogisticRegression(
        family="multinomial", regParam=1e-4, tol=1e-3, maxIter=30
    ).fit(training_df)
    predictions = model.transform(scoring_df).withColumn(
        "chances", vector_to_array("probability")
    )
    prediction_exprs = (
        f"{channel_array}[int(prediction)] AS predicted_channel",
        "array_max(chances) AS confidence",
    )
    return predictions.selectExpr(*booking_columns, *prediction_exprs)
