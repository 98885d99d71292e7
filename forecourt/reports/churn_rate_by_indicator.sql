WITH realms AS (
    SELECT d.*, r.id AS realm_id FROM dealer_master d LEFT JOIN realm_type r ON d.realm_name = r.name
), changes AS (
    SELECT *, row_number() OVER history AS row_no,
        coalesce(invoice_amount - lag(invoice_amount) OVER history, 0) AS change
    FROM billing_data
    WHERE invoice_date <= '2024-03-15'
    WINDOW history AS (
        PARTITION BY dealer_id
        ORDER BY invoice_date, invoice_no, invoice_amount, payment_due_date, payment_date, created_at, last_updated_at
    )
), standing AS (
    SELECT dealer_id, invoice_amount AS standing_amount
    FROM changes
    WHERE change >= 0
    QUALIFY row_no = max(row_no) OVER (PARTITION BY dealer_id)
), flags AS (
    SELECT realm_id, cancel_date,
        NOT EXISTS (
            FROM ads_data a WHERE a.dealer_id = r.dealer_id AND create_date BETWEEN '2023-12-16' AND '2024-03-15'
        ) AS no_ads,
        NOT EXISTS (
            FROM dealer_activity a
            WHERE a.dealer_id = r.dealer_id AND total_visits > 0 AND date BETWEEN '2023-12-16' AND '2024-03-15'
        ) AS no_visits,
        EXISTS (
            FROM billing_data b
            WHERE b.dealer_id = r.dealer_id AND payment_date::DATE BETWEEN '2023-12-16' AND '2024-03-15'
                AND payment_date >= payment_due_date + INTERVAL 31 DAY
        ) AS late_payment,
        coalesce(
            standing_amount < CASE realm_id WHEN 1 THEN 500 WHEN 2 THEN 350 WHEN 3 THEN 270 WHEN 4 THEN 325 END, false
        ) AS low_billing
    FROM realms r LEFT JOIN standing USING (dealer_id)
    WHERE signup_date <= '2024-03-15' AND (cancel_date IS NULL OR cancel_date > '2024-03-15')
)
SELECT realm_id, indicator, flagged, count(*) AS dealers, count(*) FILTER (cancel_date <= '2024-06-15') AS churned,
    churned / dealers AS churn_rate
FROM (UNPIVOT flags ON no_ads, no_visits, late_payment, low_billing INTO NAME indicator VALUE flagged)
GROUP BY realm_id, indicator, flagged
