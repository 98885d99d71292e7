WITH realms AS (
    SELECT d.*, r.id AS realm_id FROM dealer_master d LEFT JOIN realm_type r ON d.realm_name = r.name
), activity AS (
    SELECT id, dealer_id, total_time_spend, total_visits, date, realm_id,
        realm_id = 1 AND date > '2024-03-15' AS recent, recent AND date < '2024-04-15' AS in_band
    FROM dealer_activity LEFT JOIN realms USING (dealer_id)
)
SELECT * EXCLUDE (recent, in_band),
    if(recent, coalesce(sum(total_visits) FILTER (recent) OVER dealer, 0), 0)::BIGINT AS total_days_visit_last3mon,
    if(in_band, coalesce(sum(total_time_spend) FILTER (in_band) OVER dealer, 0), 0)::BIGINT AS avg_TimeSpent_60_90
FROM activity
WINDOW dealer AS (PARTITION BY dealer_id)
