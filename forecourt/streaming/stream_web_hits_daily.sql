WITH realms AS (
    SELECT d.*, r.id AS realm_id FROM dealer_master d LEFT JOIN realm_type r ON d.realm_name = r.name
)
SELECT dealer_id, hit_date::DATE AS hit_day, realm_id, count(*) AS hits, count(DISTINCT id) AS distinct_hits
FROM omniture_data LEFT JOIN realms USING (dealer_id)
WHERE dealer_id IS NOT NULL AND hit_date IS NOT NULL
GROUP BY ALL
