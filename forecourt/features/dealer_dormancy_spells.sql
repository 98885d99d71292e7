WITH days AS (
    SELECT DISTINCT dealer_id, date AS last_active FROM dealer_activity
    WHERE dealer_id IS NOT NULL AND total_visits > 0 AND date <= '2024-06-15'
), gaps AS (
    SELECT *, lead(last_active) OVER (PARTITION BY dealer_id ORDER BY last_active) AS next_active FROM days
)
SELECT *, (coalesce(next_active, DATE '2024-06-15') - last_active)::INT AS gap_days FROM gaps WHERE gap_days > 30
