WITH realms AS (
    SELECT d.*, r.id AS realm_id FROM dealer_master d LEFT JOIN realm_type r ON d.realm_name = r.name
), newest AS (
    SELECT * FROM ads_data
    QUALIFY row_number() OVER (
        PARTITION BY ad_id ORDER BY created_at DESC, dealer_id DESC, photo_count DESC, create_date DESC
    ) = 1
), exposed AS (
    SELECT dealer_id, photo_count,
        (SELECT count(*) FROM omniture_data h
         WHERE h.ad_id = a.ad_id AND hit_date >= a.create_date AND hit_date < a.create_date + INTERVAL 30 DAY
        ) AS early_hits
    FROM newest a
    WHERE create_date <= '2024-05-16'
)
SELECT realm_id, photo_count, count(*) AS ads, count(*) FILTER (early_hits > 0) AS ads_with_hits,
    sum(early_hits)::BIGINT AS hits, avg(early_hits) AS hits_per_ad
FROM exposed LEFT JOIN realms USING (dealer_id)
GROUP BY realm_id, photo_count
