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
), anchored AS MATERIALIZED (
    SELECT *, max(row_no) FILTER (change >= 0) OVER (PARTITION BY dealer_id ORDER BY row_no) AS standing_row_no
    FROM changes
)
SELECT a.dealer_id, a.row_no, a.invoice_no, a.invoice_date, a.invoice_amount, realm_id,
    s.invoice_amount AS standing_amount,
    if(standing_amount < CASE realm_id WHEN 1 THEN 500 WHEN 2 THEN 350 WHEN 3 THEN 270 WHEN 4 THEN 325 END, 1, 0)
        AS low_billing
FROM anchored a
JOIN anchored s ON s.dealer_id = a.dealer_id AND s.row_no = a.standing_row_no
LEFT JOIN realms r ON r.dealer_id = a.dealer_id
