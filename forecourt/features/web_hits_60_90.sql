WITH realms AS (
    SELECT d.*, r.id AS realm_id FROM dealer_master d LEFT JOIN realm_type r ON d.realm_name = r.name
)
SELECT h.*, realm_id
FROM omniture_data h JOIN realms USING (dealer_id)
WHERE realm_id = 2 AND hit_date > '2024-03-15' AND hit_date < '2024-04-15'
