WITH banded AS (
    SELECT *, visitor_id IS NOT NULL AND 200 * count(*) OVER (PARTITION BY visitor_id) >= count(*) OVER () AS crawled
    FROM omniture_data
    WHERE hit_date > '2024-03-15' AND hit_date < '2024-04-15'
)
SELECT d.dealer_id, count(b.id) AS clicks, clicks - count(DISTINCT b.id) AS redelivered_clicks,
    count(DISTINCT b.id) FILTER (crawled) AS crawler_clicks, count(DISTINCT b.id) - crawler_clicks AS shopper_clicks
FROM dealer_master d
JOIN realm_type r ON d.realm_name = r.name AND r.id = 2
LEFT JOIN banded b ON b.dealer_id = d.dealer_id
GROUP BY d.dealer_id
