WITH realms AS (
    SELECT d.*, r.id AS realm_id FROM dealer_master d LEFT JOIN realm_type r ON d.realm_name = r.name
), newest AS (
    SELECT * FROM ads_data
    QUALIFY row_number() OVER (
        PARTITION BY ad_id ORDER BY created_at DESC, dealer_id DESC, photo_count DESC, create_date DESC
    ) = 1
)
SELECT dealer_id, realm_id, count(*) AS qualifying_ads, avg(coalesce(photo_count, 0)) AS photo_mean
FROM newest JOIN realms USING (dealer_id)
WHERE create_date > '2024-03-15' AND (realm_id = 1 OR (realm_id IN (2, 3) AND photo_count > 5))
GROUP BY ALL
