WITH realms AS (
    SELECT d.*, r.id AS realm_id FROM dealer_master d LEFT JOIN realm_type r ON d.realm_name = r.name
), ads AS (
    SELECT dealer_id, ad_id, realm_id, photo_count, create_date,
        create_date > '2024-03-15' AND (realm_id = 1 OR photo_count > 5) AS qualifies
    FROM ads_data LEFT JOIN realms USING (dealer_id)
), means AS (
    SELECT *, avg(coalesce(photo_count, 0)) FILTER (qualifies) OVER (PARTITION BY dealer_id) AS mean FROM ads
)
SELECT coalesce(dealer_id, 0) AS dealer_id, ad_id, coalesce(realm_id, 0) AS realm_id,
    coalesce(photo_count, 0) AS photo_count, create_date,
    if(qualifies AND realm_id = 1, mean, 0) AS cycle_tot_posted_ad_pic_last,
    if(qualifies AND realm_id = 3, mean, 0) AS truck_tot_posted_ad_pic_last,
    if(qualifies AND realm_id = 2, mean, 0) AS rv_tot_posted_ad_pic_last,
    CASE WHEN realm_id = 1 THEN 'tot_posted_ad_pic_last3mon_per'
        WHEN realm_id IN (2, 3) THEN 'tot_posted_ad_5pic_last3mon_per' ELSE 'NaN' END AS parameter_name
FROM means
