WITH uses (table_name, column_name, target, id, created_at) AS (
    SELECT 'ads_data', 'dealer_id', 'dealer', dealer_id, created_at FROM ads_data
    UNION ALL SELECT 'dealer_activity', 'dealer_id', 'dealer', dealer_id, created_at FROM dealer_activity
    UNION ALL SELECT 'billing_data', 'dealer_id', 'dealer', dealer_id, created_at FROM billing_data
    UNION ALL SELECT 'omniture_data', 'dealer_id', 'dealer', dealer_id, created_at FROM omniture_data
    UNION ALL SELECT 'co_op_data', 'dealer_id', 'dealer', dealer_id, created_at FROM co_op_data
    UNION ALL SELECT 'dealer_rep_manager_mapping', 'dealer_id', 'dealer', dealer_id, created_at
        FROM dealer_rep_manager_mapping
    UNION ALL SELECT 'dealer_master', 'parent_dealer_id', 'dealer', parent_dealer_id, created_at
        FROM dealer_master
    UNION ALL SELECT 'omniture_data', 'ad_id', 'ad', ad_id, created_at FROM omniture_data
    UNION ALL SELECT 'dealer_rep_manager_mapping', 'rep_id', 'rep', rep_id, created_at
        FROM dealer_rep_manager_mapping
    UNION ALL SELECT 'dealer_rep_manager_mapping', 'manager_id', 'manager', manager_id, created_at
        FROM dealer_rep_manager_mapping
), known (target, id) AS (
    SELECT 'dealer', dealer_id FROM dealer_master
    UNION ALL SELECT 'ad', ad_id FROM ads_data
    UNION ALL SELECT 'rep', rep_id FROM rep_master
    UNION ALL SELECT 'manager', manager_id FROM manager_master
)
SELECT table_name, column_name, id AS missing_id, count(*) AS row_count, min(created_at) AS first_loaded_at
FROM uses ANTI JOIN known USING (target, id)
WHERE id IS NOT NULL
GROUP BY table_name, column_name, id
