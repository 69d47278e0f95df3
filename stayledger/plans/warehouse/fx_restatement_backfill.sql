SELECT
    check_in_month, currency, count(*) AS num_rows, sum(cents) / 100 AS revenue_zar_before,
    sum(round(restated * 100)) / 100 AS revenue_zar_after,
    count(*) FILTER (restated IS DISTINCT FROM revenue_zar) AS changed_rows
FROM (SELECT *, if(year(check_in) = 2025, dated_revenue_zar, revenue_zar) AS restated FROM priced_when_booked)
GROUP BY ALL
