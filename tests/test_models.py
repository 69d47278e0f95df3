"""Evaluate models on holdout data and compare approximate aggregates with exact results."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from stayledger.functions.sql import with_columns
from stayledger.jobs import JOBS, JOBS_BY_TOPIC
from tests.support.awkward import write_awkward_tables
from tests.support.compare import assert_same_rows, run_reference_query, rows
from tests.support.inputs import write_tables

PRIOR_YEAR_STAY = {"check_in": "2024-03-14", "check_out": "2024-03-16"}


def test_channel_predictions_beat_majority_baseline_and_are_calibrated(
    spark, sample_dir
):
    train_filter = "year(check_in) < 2025 AND booking_channel != 'Unknown'"
    [(majority_class,)] = run_reference_query(
        sample_dir, f"SELECT mode(booking_channel) FROM priced WHERE {train_filter}"
    )
    predictions_df = JOBS["predict_booking_channel"](spark, sample_dir)
    expected = run_reference_query(
        sample_dir,
        f"SELECT row_id, booking_channel FROM priced WHERE NOT ({train_filter})",
    )
    assert_same_rows(predictions_df.select("row_id", "booking_channel"), expected)

    labelled_pdf = predictions_df.where("booking_channel != 'Unknown'").toPandas()
    accuracy = (labelled_pdf.predicted_channel == labelled_pdf.booking_channel).mean()
    assert accuracy >= (labelled_pdf.booking_channel == majority_class).mean() + 0.25
    assert labelled_pdf.confidence.mean() == pytest.approx(accuracy, abs=0.05)


def test_guest_estimates_beat_mean_baseline_on_holdout(spark, sample_dir):
    labelled_clause = "FROM priced WHERE num_guests >= 1 AND year(check_in)"
    [(train_mean,)] = run_reference_query(
        sample_dir, f"SELECT avg(num_guests) {labelled_clause} < 2025"
    )
    estimates_df = JOBS["estimate_missing_guests"](spark, sample_dir)
    assert_same_rows(
        estimates_df.drop("estimated_guests"),
        run_reference_query(
            sample_dir,
            f"""
        SELECT row_id, 'holdout', num_guests {labelled_clause} >= 2025
        UNION ALL SELECT row_id, 'missing', NULL FROM judged WHERE rule_no = 8
    """,
        ),
    )
    pdf = estimates_df.toPandas()
    assert pdf.estimated_guests.between(1, 30).all()
    assert (pdf.estimated_guests - pdf.num_guests).abs().mean() <= 0.85 * (
        train_mean - pdf.num_guests
    ).abs().mean()


@pytest.mark.parametrize(
    ("job", "target", "values", "output", "learned"),
    [
        (
            "predict_booking_channel",
            "booking_channel",
            ["OTA", "Direct", "Website"],
            "predicted_channel",
            "OTA",
        ),
        (
            "predict_booking_channel",
            "booking_channel",
            ["Direct", "OTA", "Website"],
            "predicted_channel",
            "Direct",
        ),
        (
            "estimate_missing_guests",
            "num_guests",
            ["4", "1", "9"],
            "round(estimated_guests, 6)",
            4.0,
        ),
        (
            "estimate_missing_guests",
            "num_guests",
            ["1", "4", "9"],
            "round(estimated_guests, 6)",
            1.0,
        ),
    ],
)
def test_models_train_on_prior_years_only(
    spark, tmp_path, job, target, values, output, learned
):
    bookings = [
        PRIOR_YEAR_STAY | {target: values[0]},
        *({target: value} for value in values[1:]),
    ]
    assert (
        rows(
            JOBS[job](spark, write_tables(tmp_path / "a", raw_bookings=bookings)),
            output,
        )
        == [(learned,)] * 2
    )
    assert (
        rows(
            JOBS[job](spark, write_tables(tmp_path / "b", raw_bookings=bookings[1:])),
            output,
        )
        == [(None,)] * 2
    )


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    forecast_df = JOBS["forecast_monthly_revenue"](spark, sample_dir)
    assert_same_rows(
        forecast_df.drop("forecast_zar"),
        run_reference_query(
            sample_dir,
            """
        SELECT
            country, make_date(2025, month, 1),
            coalesce(sum(cents) FILTER (check_in_month = make_date(2025, month, 1)), 0) / 100,
            coalesce(sum(cents) FILTER (check_in_month = make_date(2024, month, 1)), 0) / 100
        FROM (SELECT *, unnest(range(1, 13)) AS month FROM modelled WHERE country NOTNULL AND cents NOTNULL)
        GROUP BY country, month
        HAVING count(DISTINCT check_in_month) FILTER (year(check_in) IN (2023, 2024)) >= 12
    """,
        ),
    )
    [(error, baseline_error)] = rows(
        forecast_df,
        "sum(abs(forecast_zar - actual_zar))",
        "sum(abs(prior_year_zar - actual_zar))",
    )
    assert error < 0.9 * baseline_error


def test_forecast_extrapolates_trend_and_seasonality_from_prior_years(spark, tmp_path):
    bookings = [
        {
            "check_in": f"1/{month}/{year}",
            "check_out": f"2/{month}/{year}",
            "revenue": "100",
        }
        for year, volume in ((2023, 2), (2024, 3), (2025, 1))
        for month in range(1, 13)
        for _ in range(volume * month)
    ]
    forecast_df = JOBS["forecast_monthly_revenue"](
        spark, write_tables(tmp_path, raw_bookings=bookings)
    )
    forecast_by_month = dict(rows(forecast_df, "month(check_in_month)", "forecast_zar"))
    assert forecast_by_month == pytest.approx(
        {month: 450 * month for month in range(1, 13)}
    )


def test_report_year_bookings_do_not_leak_into_forecast(spark, tiny_dir, tmp_path):
    data_dir = write_tables(tmp_path, as_folders=True)
    for table in ("raw_bookings", "raw_properties", "raw_fx_rates"):
        source_df = spark.read.parquet(f"{tiny_dir}/{table}.parquet")
        if table == "raw_bookings":
            source_df = with_columns(
                source_df, revenue="if(contains(check_in, '2025'), '7', revenue)"
            )
        source_df.write.mode("append").parquet(f"{data_dir}/{table}.parquet")
    forecasts = (
        JOBS["forecast_monthly_revenue"](spark, folder).drop("actual_zar")
        for folder in (tiny_dir, data_dir)
    )
    assert_same_rows(*forecasts)


def test_segments_explain_at_least_half_the_variance(spark, sample_dir):
    segments_df = JOBS["property_segments"](spark, sample_dir)
    assert_same_rows(
        segments_df.drop("segment"),
        run_reference_query(
            sample_dir,
            """
        SELECT
            property_id, count(*), avg(num_nights), avg(num_guests),
            avg((booking_channel = 'OTA')::INTEGER), avg((booking_channel = 'Travel Agent')::INTEGER)
        FROM priced GROUP BY ALL HAVING count(*) >= 20
    """,
        ),
    )
    pdf = segments_df.toPandas()
    features = pdf.iloc[:, 2:6]
    scaled = (features - features.mean()) / features.std(ddof=0)
    residuals = scaled - scaled.groupby(pdf.segment).transform("mean")
    assert set(pdf.segment) == {0, 1, 2, 3}
    assert (residuals**2).to_numpy().sum() <= (scaled**2).to_numpy().sum() / 2


@pytest.mark.parametrize(
    ("party_sizes", "segment_sizes"), [("2", [1]), ("222", [3]), ("2255", [2, 2])]
)
def test_properties_with_equal_features_share_a_segment(
    spark, tmp_path, party_sizes, segment_sizes
):
    properties = [
        {"property_id": f"P{n}", "num_guests": guests}
        for n, guests in enumerate(party_sizes)
    ]
    data_dir = write_tables(
        tmp_path, raw_properties=properties, raw_bookings=properties * 20
    )
    assert (
        sorted(
            Counter(
                rows(JOBS["property_segments"](spark, data_dir), "segment")
            ).values()
        )
        == segment_sizes
    )


def test_rate_ranges_match_reference_sigma_clipping_per_property(spark, sample_dir):
    ranges = {
        row[0]: row[1:]
        for row in rows(JOBS["room_rate_outlier_clipping"](spark, sample_dir))
    }
    rates = run_reference_query(
        sample_dir,
        """
        SELECT property_id, list(room_rate * fx_rate_to_zar)
        FROM priced WHERE room_rate > 0 AND fx_rate_to_zar > 0 GROUP BY ALL
    """,
    )
    assert len(ranges) == len(rates)
    for property_id, amounts in rates:
        inliers, passes = np.log(amounts), 0
        while (
            passes < 10
            and (
                outlier_mask := abs(inliers - inliers.mean()) > 3 * inliers.std() + 1e-9
            ).any()
        ):
            inliers = inliers[~outlier_mask]
            passes = passes + 1
        bounds = np.exp(inliers.mean() + np.array([0, -3, 3]) * inliers.std())
        assert ranges[property_id] == pytest.approx(
            (len(amounts), len(amounts) - len(inliers), passes, *bounds), rel=1e-9
        )


def test_only_injected_anomalies_are_flagged(spark, tmp_path):
    random = Random(5)

    def make_booking(property_id: str, rate: float, nights: int, guests: int) -> dict:
        rate *= random.uniform(0.9, 1.1)
        return {
            "property_id": property_id,
            "room_rate": f"{rate:.2f}",
            "check_out": f"2025-03-{14 + nights}",
            "num_guests": str(guests),
            "revenue": f"{rate * nights:.2f}",
            "created_at": f"2025-02-{random.randrange(10, 28)}",
        }

    rates = {"P1": 100, "P2": 5000}
    normal_bookings = [
        make_booking(name, rate, size, size)
        for name, rate in rates.items()
        for size in (1, 2, 4, 6) * 50
    ]
    # A price outlier (P1's low rate at P2), then a stay length and guest count that are anomalous only in combination.
    anomalies = [make_booking("P2", 100, 2, 2), make_booking("P1", 100, 1, 6)]
    properties = [{"property_id": name} for name in rates]
    data_dir = write_tables(
        tmp_path, raw_bookings=anomalies + normal_bookings, raw_properties=properties
    )
    flagged = dict(
        rows(
            JOBS["booking_anomaly_scores"](spark, data_dir).where("is_anomaly"),
            "row_id",
            "main_factor",
        )
    )
    assert flagged.keys() == {1, 2}
    assert flagged[1] == "price"


def test_anomaly_scores_flag_tenfold_rate_revenue_mismatches(spark, sample_dir):
    mismatches = run_reference_query(
        sample_dir,
        """
        SELECT row_id FROM priced
        WHERE room_rate * (check_out::DATE - check_in::DATE) / revenue NOT BETWEEN 1 / 8 AND 8
            AND room_rate > 0 AND num_nights > 0
    """,
    )
    scores_df = JOBS["booking_anomaly_scores"](spark, sample_dir)
    flagged = set(rows(scores_df.where("is_anomaly"), "row_id"))
    assert len(flagged & set(mismatches)) >= 0.95 * len(mismatches) > 20
    assert len(flagged) < 0.03 * scores_df.count()


def test_quantile_rank_error_is_within_half_a_percent(spark, sample_dir):
    estimates = {
        row[:2]: row[2:]
        for row in rows(JOBS["approx_stay_quantiles"](spark, sample_dir))
    }
    groups = run_reference_query(
        sample_dir,
        """
        SELECT booking_channel, name, list(value)
        FROM (UNPIVOT priced ON num_nights::DOUBLE, num_guests, revenue_zar) GROUP BY ALL
    """,
    )
    assert len(estimates) == len(groups)
    for channel, measure, values in groups:
        count, *quantiles, max_value = estimates[channel, measure]
        assert (count, max_value) == (len(values), max(values))
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert estimate in values
            assert np.mean(np.less(values, estimate)) <= probability + 0.005
            assert np.mean(np.less_equal(values, estimate)) >= probability - 0.005


def test_distinct_key_estimates_are_within_five_percent(spark, sample_dir):
    estimates = {
        row[:2]: row[2:]
        for row in rows(JOBS["approx_distinct_keys"](spark, sample_dir))
    }
    exact_counts = run_reference_query(
        sample_dir,
        """
        SELECT
            date_trunc('month', landed_at)::DATE AS month, count(*),
            count(DISTINCT nullif(booking_id, '')), count(DISTINCT nullif(property_id, ''))
        FROM cleaned GROUP BY ROLLUP (month)
    """,
    )
    assert estimates == {
        row[:2]: pytest.approx(row[2:], rel=0.05, abs=2) for row in exact_counts
    }


@pytest.mark.parametrize(
    "write", [write_awkward_tables, write_tables], ids=["awkward", "empty"]
)
@pytest.mark.parametrize(
    "job",
    [
        *JOBS_BY_TOPIC["Models"],
        JOBS["approx_stay_quantiles"],
        JOBS["approx_distinct_keys"],
    ],
)
def test_edge_case_input_produces_no_errors_or_nans(spark, tmp_path, job, write):
    values = [
        value
        for row in rows(job(spark, write(tmp_path)))
        for value in row
        if isinstance(value, float)
    ]
    assert not np.isnan(values).any()
