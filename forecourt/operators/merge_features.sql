SELECT coalesce(a.ad_id, h.ad_id) AS ad_id, dealer_id, photo_count, hit_count,
    CASE WHEN hit_count IS NULL THEN 'base' WHEN a.ad_id IS NULL THEN 'feature' ELSE 'both' END AS side
FROM ads_data a
FULL JOIN (SELECT ad_id, count(*) AS hit_count FROM omniture_data GROUP BY ad_id) h ON a.ad_id = h.ad_id
