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
SELECT invoice_no, dealer_id, realm_id, standing_amount AS last_month_billing_amount,
    if(dealer_id IS NULL, NULL, if(realm_id = 1 AND standing_amount < 500, 1, 0)) AS last30_billing_500,
    if(dealer_id IS NULL, NULL, if(realm_id = 2 AND standing_amount < 350, 1, 0)) AS last30_billing_350,
    if(dealer_id IS NULL, NULL, if(realm_id = 3 AND standing_amount < 270, 1, 0)) AS last30_billing_270,
    if(dealer_id IS NULL, NULL, if(realm_id = 4 AND standing_amount < 325, 1, 0)) AS last30_billing_325,
    invoice_date,
    coalesce(
        'last30_billing_' || CASE realm_id WHEN 1 THEN 500 WHEN 2 THEN 350 WHEN 3 THEN 270 WHEN 4 THEN 325 END, 'NaN'
    ) AS parameter_name
FROM billing_data LEFT JOIN realms USING (dealer_id) LEFT JOIN standing USING (dealer_id)
