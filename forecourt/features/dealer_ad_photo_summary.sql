WITH realms AS (
    SELECT d.*, r.id AS realm_id FROM dealer_master d LEFT JOIN realm_type r ON d.realm_name = r.name
)
SELECT dealer_id, realm_id, count(ad_id) AS recent_ads,
    count(ad_id) FILTER (realm_id = 1 OR photo_count > 5) AS qualifying_ads,
    coalesce(sum(photo_count) FILTER (realm_id = 1 OR photo_count > 5), 0)::BIGINT AS photo_total,
    photo_total / greatest(qualifying_ads, 1) AS photo_mean,
    count(*) FILTER (photo_count > if(realm_id = 1, 0, 5)) / greatest(recent_ads, 1) AS pictured_share
FROM realms LEFT JOIN (SELECT * FROM ads_data WHERE create_date > '2024-03-15') USING (dealer_id)
WHERE realm_id IN (1, 2, 3)
GROUP BY dealer_id, realm_id
