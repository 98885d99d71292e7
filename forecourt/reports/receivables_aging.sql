WITH newest AS (
    SELECT *, floor((epoch_us(TIMESTAMP '2024-06-15') - epoch_us(payment_due_date)) / 86400e6) AS age
    FROM billing_data
    QUALIFY row_number() OVER (
        PARTITION BY invoice_no
        ORDER BY created_at DESC, dealer_id DESC, invoice_amount DESC, invoice_date DESC, payment_due_date DESC,
            payment_date DESC
    ) = 1
)
SELECT dealer_id,
    CASE WHEN age <= 0 THEN 'not_due' WHEN age <= 30 THEN 'in_grace' WHEN age <= 60 THEN '31_60'
        WHEN age <= 90 THEN '61_90' WHEN age > 90 THEN 'over_90' ELSE 'no_due_date' END AS age_band,
    count(*) AS invoices, coalesce(sum(invoice_amount::DECIMAL(18, 2)), 0)::DOUBLE AS open_amount
FROM newest
WHERE payment_date IS NULL OR payment_date > '2024-06-15'
GROUP BY ALL
