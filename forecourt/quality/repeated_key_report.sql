WITH facts AS (
    SELECT 'ads_data' AS table_name, ad_id AS row_id, created_at,
        dense_rank() OVER (ORDER BY dealer_id, photo_count, create_date) AS version
    FROM ads_data
    UNION ALL
    SELECT 'dealer_activity', id, created_at,
        dense_rank() OVER (ORDER BY dealer_id, total_time_spend, total_visits, date)
    FROM dealer_activity
    UNION ALL
    SELECT 'billing_data', invoice_no, created_at,
        dense_rank() OVER (ORDER BY dealer_id, invoice_amount, invoice_date, payment_due_date, payment_date)
    FROM billing_data
    UNION ALL
    SELECT 'omniture_data', id, created_at,
        dense_rank() OVER (ORDER BY dealer_id, hit_date, create_date, date, visitor_id, ad_id, page_path)
    FROM omniture_data
    UNION ALL
    SELECT 'co_op_data', id, created_at, dense_rank() OVER (ORDER BY dealer_id, co_op_date, claim_amount, remark)
    FROM co_op_data
)
SELECT table_name, row_id, count(*) AS row_count, count(DISTINCT version) AS versions,
    min(created_at) AS first_loaded_at, max(created_at) AS last_loaded_at
FROM facts
GROUP BY table_name, row_id
HAVING count(*) > 1
