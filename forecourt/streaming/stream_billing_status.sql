WITH realms AS (
    SELECT d.*, r.id AS realm_id FROM dealer_master d LEFT JOIN realm_type r ON d.realm_name = r.name
), changes AS (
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
SELECT dealer_id, realm_id, row_no AS invoices, invoice_no AS latest_invoice_no,
    CASE WHEN change > 0 THEN 'U' WHEN change < 0 THEN 'D' ELSE 'A' END AS dealer_change_status,
    standing_amount AS last_month_billing_amount,
    if(standing_amount < CASE realm_id WHEN 1 THEN 500 WHEN 2 THEN 350 WHEN 3 THEN 270 WHEN 4 THEN 325 END, 1, 0)
        AS low_billing
FROM changes JOIN standing USING (dealer_id) LEFT JOIN realms USING (dealer_id)
QUALIFY row_no = max(row_no) OVER (PARTITION BY dealer_id)
