WITH given (lookup_table, given_name, dealers) AS (
    SELECT 'realm_type', realm_name, count(*) FROM dealer_master GROUP BY realm_name
    UNION ALL SELECT 'category', category_name, count(*) FROM dealer_master GROUP BY category_name
), known (lookup, id, name) AS (
    SELECT 'realm_type', id, name FROM realm_type UNION ALL SELECT 'category', id, name FROM category
)
SELECT *,
    (SELECT min(id) FROM known WHERE lookup = lookup_table AND lower(trim(name, ' ')) = lower(trim(given_name, ' ')))
        AS likely_id
FROM given
WHERE NOT EXISTS (FROM known WHERE lookup = lookup_table AND name IS NOT DISTINCT FROM given_name)
