WITH payments AS (
    SELECT dealer_id, floor((epoch_us(payment_date) - epoch_us(payment_due_date)) / 86400e6)::BIGINT - 30 AS days
    FROM billing_data
    WHERE dealer_id IS NOT NULL
)
SELECT dealer_id, count(*) AS invoices, count(*) FILTER (days <= 0) AS on_time_invoices,
    count(*) FILTER (days > 0) AS late_invoices, count(*) FILTER (days IS NULL) AS undecided_invoices,
    avg((days <= 0)::INT) AS on_time_share, avg(days) FILTER (days > 0) AS mean_days_late,
    max(days) FILTER (days > 0) AS max_days_late
FROM payments
GROUP BY dealer_id
