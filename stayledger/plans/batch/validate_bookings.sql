SELECT row_id, booking_id, rejection_reason
FROM judged
