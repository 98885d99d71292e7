SELECT source_table, dealer_id, create_date, date, invoice_date, photo_count, total_visits, invoice_amount, created_at
FROM (
    SELECT 'ads_data' AS source_table, * FROM ads_data
    UNION ALL BY NAME SELECT 'dealer_activity' AS source_table, * FROM dealer_activity
    UNION ALL BY NAME SELECT 'billing_data' AS source_table, * FROM billing_data
)
