WITH invoices AS (
    SELECT *, row_number() OVER () AS row_no FROM billing_data WHERE invoice_date IS NOT NULL
), credited AS (
    SELECT date_trunc('month', invoice_date)::DATE AS month_start, b.dealer_id, invoice_amount, rep_id, manager_id
    FROM invoices b
    LEFT JOIN dealer_rep_manager_mapping m ON m.dealer_id = b.dealer_id AND assigned_date <= invoice_date
    QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY assigned_date DESC, rep_id DESC, manager_id DESC) = 1
)
SELECT month_start,
    CASE grouping(manager_id, rep_id) WHEN 0 THEN 'rep' WHEN 1 THEN 'manager' ELSE 'all' END AS total_level,
    manager_id, rep_id, count(*) AS invoices, count(DISTINCT dealer_id) AS dealers,
    coalesce(sum(invoice_amount::DECIMAL(18, 2)), 0)::DOUBLE AS billed
FROM credited
GROUP BY month_start, ROLLUP (manager_id, rep_id)
