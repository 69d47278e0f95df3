"""Property segmentation using k-means clustering."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame, SparkSession

from stayledger.bookings.flow import BookingFlow
from stayledger.functions.sql import with_columns, aliased_columns
from stayledger.plans.models.features import vectorize_features, feature_array
from stayledger.sinks.scratch import checkpoint

_FEATURES = {
    "avg_nights": "avg(num_nights)",
    "avg_guests": "avg(num_guests)",
    "ota_share": "avg(int(booking_channel = 'OTA'))",
    "travel_agent_share": "avg(int(booking_channel = 'Travel Agent'))",
}
# Accept a fit once the within-cluster variance is at most this fraction of the total variance.
_GOOD_FIT_THRESHOLD = 0.5
_MAX_INITIALISATIONS = 12


def property_segments(
    spark: SparkSession, data_dir: str, segments: int = 4, min_rows: int = 20
) -> DataFrame:
    """Cluster properties with at least ``min_rows`` bookings by standardised nights, guests and channel mix."""
    by_property = BookingFlow.open(spark, data_dir).kept.groupBy("property_id")
    profiles = checkpoint(
        by_property.agg(*aliased_columns(num_rows="count(*)", **_FEATURES)).where(
            f"num_rows >= {min_rows}"
        )
    )
    scaled_features = _standardise_features(profiles)
    if not scaled_features:
        return with_columns(profiles, segment="0L")
    dataset = vectorize_features(
        profiles.selectExpr("*", feature_array(scaled_features))
    )
    model = _fit_best_kmeans(dataset, segments, dimensions=len(scaled_features))
    return model.transform(dataset).selectExpr(
        *profiles.columns, "bigint(prediction) AS segment"
    )


def _standardise_features(profiles: DataFrame) -> list[str]:
    """Return expressions that scale each non-constant feature to zero mean and unit variance."""
    moments = profiles.selectExpr(
        *(f"array(avg({name}), stddev_pop({name})) AS {name}" for name in _FEATURES)
    ).first()
    return [
        f"({name} - double('{mean}')) / double('{stddev}')"
        for name, (mean, stddev) in moments.asDict().items()
        if stddev is not None and 1e-12 < stddev < float("inf")
    ]


def _fit_best_kmeans(dataset: DataFrame, segments: int, dimensions: int) -> KMeansModel:
    """Return the lowest-cost k-means model, trying new seeds until the fit is acceptable to avoid poor local optima."""
    models = []
    for seed in range(_MAX_INITIALISATIONS):
        models.append(KMeans(k=segments, seed=seed, maxIter=40, tol=0.01).fit(dataset))
        summary = models[-1].summary
        if summary.trainingCost <= _GOOD_FIT_THRESHOLD * dimensions * sum(
            summary.clusterSizes
        ):
            break
    return min(models, key=lambda model: model.summary.trainingCost)
