WITH months AS (
    SELECT property_id, check_in_month, count(booking_id) AS num_bookings, sum(cents) AS cents FROM priced GROUP BY ALL
)
SELECT
    this.property_id, this.check_in_month, this.num_bookings,
    this.cents / 100 AS total_revenue_zar,
    earlier.cents / 100 AS prior_year_revenue_zar,
    total_revenue_zar / nullif(prior_year_revenue_zar, 0) AS ratio_to_prior_year,
    sum(this.cents) OVER (
        PARTITION BY this.property_id, year(this.check_in_month) ORDER BY this.check_in_month
    ) / 100 AS year_to_date_zar
FROM months AS this
LEFT JOIN months AS earlier
    ON earlier.property_id = this.property_id AND earlier.check_in_month + INTERVAL 1 YEAR = this.check_in_month
