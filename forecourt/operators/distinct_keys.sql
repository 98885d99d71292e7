WITH uses AS (
    SELECT dealer_id, 'ads' AS source FROM ads_data
    UNION ALL SELECT dealer_id, 'activity' AS source FROM dealer_activity
    UNION ALL SELECT dealer_id, 'billing' AS source FROM billing_data
    UNION ALL SELECT dealer_id, 'hits' AS source FROM omniture_data
    UNION ALL SELECT dealer_id, 'co_op' AS source FROM co_op_data
    UNION ALL SELECT dealer_id, 'master' AS source FROM dealer_master
)
SELECT dealer_id,
    bool_or(source = 'ads') AS in_ads,
    bool_or(source = 'activity') AS in_activity,
    bool_or(source = 'billing') AS in_billing,
    bool_or(source = 'hits') AS in_hits,
    bool_or(source = 'co_op') AS in_co_op,
    bool_or(source = 'master') AS in_master
FROM uses
WHERE dealer_id IS NOT NULL
GROUP BY dealer_id
HAVING bool_or(source != 'master')
