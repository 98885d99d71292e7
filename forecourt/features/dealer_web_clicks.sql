WITH realms AS (
    SELECT d.*, r.id AS realm_id FROM dealer_master d LEFT JOIN realm_type r ON d.realm_name = r.name
)
SELECT dealer_id,
    count(*) FILTER (hit_date > '2024-03-15' AND hit_date < '2024-04-15') AS clicks_dealer_website_60_90
FROM realms LEFT JOIN omniture_data USING (dealer_id)
WHERE realm_id = 2
GROUP BY dealer_id
