SELECT d.* EXCLUDE (realm_name, category_name), r.id AS realm_id, c.id AS category_id
FROM dealer_master d
LEFT JOIN realm_type r ON d.realm_name IS NOT DISTINCT FROM r.name
LEFT JOIN category c ON d.category_name IS NOT DISTINCT FROM c.name
