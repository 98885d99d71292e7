WITH realms AS (
    SELECT d.*, r.id AS realm_id FROM dealer_master d LEFT JOIN realm_type r ON d.realm_name = r.name
), tenures AS (
    SELECT realm_id, cancel_date <= '2024-06-15' AS gone,
        (least(cancel_date, DATE '2024-06-15') - signup_date)::INT AS tenure_days
    FROM realms
    WHERE signup_date <= '2024-06-15' AND (cancel_date IS NULL OR cancel_date >= signup_date)
), risks AS (
    SELECT *, count(*) OVER (PARTITION BY realm_id ORDER BY tenure_days DESC) AS at_risk FROM tenures
), steps AS (
    SELECT realm_id, tenure_days, at_risk, count(*) AS cancelled FROM risks WHERE gone GROUP BY ALL
)
SELECT *, product(1 - cancelled / at_risk) OVER (PARTITION BY realm_id ORDER BY tenure_days) AS survival FROM steps
