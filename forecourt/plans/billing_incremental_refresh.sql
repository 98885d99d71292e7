WITH changes AS (
    SELECT *, row_number() OVER history AS row_no,
        coalesce(invoice_amount - lag(invoice_amount) OVER history, 0) AS change
    FROM billing_data
    WHERE dealer_id IS NOT NULL
    WINDOW history AS (
        PARTITION BY dealer_id
        ORDER BY invoice_date, invoice_no, invoice_amount, payment_due_date, payment_date, created_at, last_updated_at
    )
), standing AS (
    SELECT dealer_id, invoice_amount AS standing_amount
    FROM changes
    WHERE change >= 0
    QUALIFY row_no = max(row_no) OVER (PARTITION BY dealer_id)
)
SELECT invoice_no, dealer_id, invoice_date, invoice_amount, change AS billing_change_previous_month,
    CASE WHEN change > 0 THEN 'U' WHEN change < 0 THEN 'D' ELSE 'A' END AS dealer_change_status,
    standing_amount AS last_month_billing_amount,
    max(created_at) OVER (PARTITION BY dealer_id) >= '2024-06-12' AS refreshed
FROM changes JOIN standing USING (dealer_id)
