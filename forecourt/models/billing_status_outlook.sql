WITH RECURSIVE realms AS (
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
), steps AS (
    SELECT realm_id, CASE WHEN change > 0 THEN 'U' WHEN change < 0 THEN 'D' ELSE 'A' END AS to_status,
        lag(to_status) OVER (PARTITION BY dealer_id ORDER BY row_no) AS from_status
    FROM changes LEFT JOIN realms USING (dealer_id)
), pairs AS (
    SELECT *, unnest(['A', 'D', 'U']) AS to_status
    FROM (SELECT *, unnest(['A', 'D', 'U']) AS from_status FROM (SELECT DISTINCT realm_id FROM steps))
), one_step AS MATERIALIZED (
    SELECT p.realm_id, p.from_status, p.to_status,
        coalesce(avg((s.to_status = p.to_status)::INT), (p.from_status = p.to_status)::INT) AS chance
    FROM pairs p LEFT JOIN steps s ON s.realm_id IS NOT DISTINCT FROM p.realm_id AND s.from_status = p.from_status
    GROUP BY p.realm_id, p.from_status, p.to_status
), outlook AS (
    SELECT realm_id, from_status, to_status, 1 AS invoices_ahead, chance AS probability FROM one_step
    UNION ALL
    SELECT o.realm_id, o.from_status, s.to_status, invoices_ahead + 1, sum(probability * chance)
    FROM outlook o JOIN one_step s ON s.realm_id IS NOT DISTINCT FROM o.realm_id AND s.from_status = o.to_status
    WHERE invoices_ahead < 12
    GROUP BY ALL
)
SELECT * FROM outlook
