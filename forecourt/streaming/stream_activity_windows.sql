WITH windows AS (
    SELECT *, DATE '1970-01-01' + 30 * (floor((date - DATE '1970-01-01') / 30)::INT - unnest([0, 1, 2])) AS window_start
    FROM dealer_activity
    WHERE dealer_id IS NOT NULL AND date IS NOT NULL
)
SELECT dealer_id, window_start, window_start + 90 AS window_end, count(*) AS row_count,
    coalesce(sum(total_visits), 0)::BIGINT AS visits, coalesce(sum(total_time_spend), 0)::BIGINT AS time_spent
FROM windows
GROUP BY ALL
