SELECT
    row_id, booking_id, property_id, if(rule_no IS NULL, 'clean', 'quarantine') AS destination, rejection_reason,
    if(rule_no IS NULL, num_nights, NULL) AS num_nights, if(rule_no IS NULL, revenue_zar, NULL) AS revenue_zar
FROM judged
