WITH billed AS (
    SELECT DISTINCT dealer_id, date_trunc('month', invoice_date)::DATE AS month_start
    FROM billing_data
    WHERE dealer_id IS NOT NULL AND invoice_amount > 0 AND invoice_date <= '2024-05-31'
), cohorts AS (
    SELECT dealer_id, min(month_start) AS cohort_month FROM billed GROUP BY dealer_id
), grid AS (
    SELECT *, unnest(generate_series(0, date_diff('month', cohort_month, DATE '2024-05-01')))::INT AS months_later
    FROM cohorts
)
SELECT cohort_month, months_later, count(*) AS cohort_dealers, count(b.dealer_id) AS billed_dealers,
    billed_dealers / cohort_dealers AS retention
FROM grid g
LEFT JOIN billed b ON b.dealer_id = g.dealer_id AND month_start = cohort_month + to_months(months_later)
GROUP BY cohort_month, months_later
