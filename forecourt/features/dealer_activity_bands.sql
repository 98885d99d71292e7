WITH recent AS (
    SELECT *, CASE WHEN date < '2024-04-15' THEN '60_90' WHEN date < '2024-05-15' THEN '30_60' ELSE '0_30' END AS band
    FROM dealer_activity
    WHERE dealer_id IS NOT NULL AND date > '2024-03-15'
), grid AS (
    SELECT dealer_id, unnest(['60_90', '30_60', '0_30']) AS band FROM (SELECT DISTINCT dealer_id FROM recent)
), totals AS (
    SELECT dealer_id, band, count(DISTINCT date) FILTER (total_visits > 0) AS days_visited,
        coalesce(sum(total_visits), 0)::BIGINT AS visits, coalesce(sum(total_time_spend), 0)::BIGINT AS time_spent
    FROM grid LEFT JOIN recent USING (dealer_id, band)
    GROUP BY dealer_id, band
)
SELECT *, time_spent / nullif(visits, 0) AS time_per_visit,
    visits - lag(visits) OVER (PARTITION BY dealer_id ORDER BY band DESC) AS visit_change
FROM totals
