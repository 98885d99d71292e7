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
), assignments AS (
    SELECT dealer_id, rep_id, manager_id FROM dealer_rep_manager_mapping
    WHERE assigned_date <= '2024-06-15'
    QUALIFY row_number() OVER (PARTITION BY dealer_id ORDER BY assigned_date DESC, rep_id DESC, manager_id DESC) = 1
)
SELECT dealer_id, realm_id, standing_amount AS last_amount, round(threshold - standing_amount, 2) AS shortfall,
    rep_id, r.name AS rep_name, manager_id, m.name AS manager_name,
    row_number() OVER (PARTITION BY rep_id ORDER BY shortfall DESC, dealer_id) AS call_rank
FROM realms
JOIN (VALUES (1, 500), (2, 350), (3, 270), (4, 325)) t (realm_id, threshold) USING (realm_id)
JOIN standing USING (dealer_id)
LEFT JOIN assignments USING (dealer_id)
LEFT JOIN rep_master r USING (rep_id)
LEFT JOIN manager_master m USING (manager_id)
WHERE cancel_date IS NULL AND standing_amount < threshold
