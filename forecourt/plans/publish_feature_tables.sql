WITH realms AS (
    SELECT d.*, r.id AS realm_id FROM dealer_master d LEFT JOIN realm_type r ON d.realm_name = r.name
)
SELECT 'dealer_dimension' AS output_table, count(*) AS row_count, count(DISTINCT dealer_id) AS dealer_count
FROM realms LEFT JOIN category ON category_name IS NOT DISTINCT FROM name
UNION ALL SELECT 'dealer_realm_map', count(*), count(DISTINCT dealer_id) FROM realms
UNION ALL SELECT 'co_op_calendar', count(*), count(DISTINCT dealer_id) FROM co_op_data
UNION ALL SELECT 'ad_features', count(*), count(DISTINCT coalesce(dealer_id, 0)) FROM ads_data
UNION ALL SELECT 'activity_features', count(*), count(DISTINCT dealer_id) FROM dealer_activity
UNION ALL SELECT 'billing_features', count(*), count(DISTINCT dealer_id) FROM billing_data
UNION ALL SELECT 'billing_parameters', count(*), count(DISTINCT dealer_id) FROM billing_data
UNION ALL SELECT 'payment_features', count(*), count(DISTINCT dealer_id) FROM billing_data
UNION ALL SELECT 'web_hits_60_90', count(*), count(DISTINCT dealer_id)
FROM omniture_data JOIN realms USING (dealer_id)
WHERE realm_id = 2 AND hit_date > '2024-03-15' AND hit_date < '2024-04-15'
