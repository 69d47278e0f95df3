SELECT row_id, booking_id, currency, revenue, rate_date, dated_rate AS fx_rate_to_zar, dated_revenue_zar AS revenue_zar
FROM priced_when_booked
