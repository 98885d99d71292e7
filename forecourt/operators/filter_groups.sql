SELECT id, dealer_id, total_time_spend, total_visits, date, count(*) OVER (PARTITION BY dealer_id) AS group_rows
FROM dealer_activity
WHERE dealer_id IS NOT NULL
