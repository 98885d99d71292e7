WITH facts (table_name, load_date, event_day) AS (
    SELECT 'ads_data', created_at::DATE, create_date::DATE FROM ads_data
    UNION ALL SELECT 'dealer_activity', created_at::DATE, date::DATE FROM dealer_activity
    UNION ALL SELECT 'billing_data', created_at::DATE, invoice_date::DATE FROM billing_data
    UNION ALL SELECT 'omniture_data', created_at::DATE, hit_date::DATE FROM omniture_data
    UNION ALL SELECT 'co_op_data', created_at::DATE, co_op_date::DATE FROM co_op_data
)
SELECT table_name, load_date, count(*) AS row_count, count(*) FILTER (event_day IS NULL) AS undated_rows,
    count(*) FILTER (event_day > load_date) AS future_rows, count(*) FILTER (load_date - event_day > 1) AS late_rows,
    max(load_date - event_day)::INT AS max_lag_days
FROM facts
GROUP BY table_name, load_date
