WITH months AS (
    SELECT dealer_id, signup_date, cancel_date,
        unnest(range(DATE '2023-06-01', DATE '2024-06-01', INTERVAL 1 MONTH))::DATE AS month_start
    FROM dealer_master
), charged AS (
    SELECT m.*, count(invoice_no) AS invoices, coalesce(sum(invoice_amount::DECIMAL(18, 2)), 0)::DOUBLE AS billed
    FROM months m
    LEFT JOIN billing_data b
        ON b.dealer_id = m.dealer_id AND date_trunc('month', invoice_date) = month_start AND invoice_amount > 0
    GROUP BY ALL
)
SELECT dealer_id, month_start, if(invoices = 0, 'unbilled', 'outside_contract') AS finding, invoices, billed
FROM charged
WHERE if(
    invoices = 0,
    signup_date <= month_start AND (cancel_date IS NULL OR cancel_date > last_day(month_start)),
    signup_date > last_day(month_start) OR cancel_date < month_start
)
