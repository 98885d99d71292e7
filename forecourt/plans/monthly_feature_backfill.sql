WITH grid AS (
    SELECT last_day(DATE '2023-06-01' + to_months(months::INT)) AS as_of, dealer_id,
        (as_of - INTERVAL 3 MONTH)::DATE AS t3, (as_of - INTERVAL 2 MONTH)::DATE AS t2,
        last_day(as_of - INTERVAL 1 MONTH) AS event_date
    FROM (SELECT dealer_id, unnest(range(12)) AS months FROM dealer_master)
)
SELECT *,
    (SELECT count(*) FROM ads_data f
     WHERE f.dealer_id = g.dealer_id AND create_date > t3 AND create_date <= as_of) AS ads,
    (SELECT coalesce(sum(total_visits), 0)::BIGINT FROM dealer_activity f
     WHERE f.dealer_id = g.dealer_id AND date > t3 AND date <= as_of) AS visits,
    (SELECT coalesce(sum(total_time_spend), 0)::BIGINT FROM dealer_activity f
     WHERE f.dealer_id = g.dealer_id AND date > t3 AND date < t2) AS time_spent_60_90,
    (SELECT count(*) FROM omniture_data f
     WHERE f.dealer_id = g.dealer_id AND hit_date > t3 AND hit_date < t2) AS hits_60_90
FROM grid g
