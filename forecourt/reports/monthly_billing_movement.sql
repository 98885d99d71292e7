WITH realms AS (
    SELECT d.*, r.id AS realm_id FROM dealer_master d LEFT JOIN realm_type r ON d.realm_name = r.name
), months AS (
    SELECT dealer_id, date_trunc('month', invoice_date)::DATE AS month_start,
        sum(invoice_amount::DECIMAL(18, 2)) AS billed
    FROM billing_data
    WHERE dealer_id IS NOT NULL AND invoice_amount IS NOT NULL AND invoice_date <= '2024-05-31'
    GROUP BY ALL
), shifted AS (
    SELECT dealer_id, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, billed AS earlier FROM months
), moves AS (
    SELECT dealer_id, month_start, coalesce(billed, 0) - coalesce(earlier, 0) AS change,
        CASE WHEN month_start = min(month_start) OVER (PARTITION BY dealer_id) THEN 'new'
            WHEN earlier IS NULL THEN 'returned' WHEN billed IS NULL THEN 'lost'
            WHEN billed > earlier THEN 'up' WHEN billed < earlier THEN 'down' ELSE 'same' END AS movement
    FROM months FULL JOIN shifted USING (dealer_id, month_start)
)
SELECT month_start, realm_id, movement, count(*) AS dealers, sum(change)::DOUBLE AS amount_change
FROM moves LEFT JOIN realms USING (dealer_id)
WHERE month_start <= '2024-05-01'
GROUP BY ALL
