WITH RECURSIVE walks (dealer_id, path, parent) AS (
    SELECT dealer_id, [dealer_id], parent_dealer_id FROM dealer_master
    UNION ALL
    SELECT w.dealer_id, list_append(path, d.dealer_id), d.parent_dealer_id
    FROM walks w JOIN dealer_master d ON d.dealer_id = w.parent
    WHERE NOT list_contains(path, d.dealer_id)
), roots AS (
    SELECT dealer_id, path,
        if(list_contains(path, parent), list_min(path[list_position(path, parent):]), path[-1]) AS root_dealer_id
    FROM walks
    QUALIFY len(path) = max(len(path)) OVER (PARTITION BY dealer_id)
), recent AS (
    SELECT dealer_id, sum(invoice_amount::DECIMAL(18, 2)) AS billed
    FROM billing_data WHERE invoice_date > '2024-03-15' GROUP BY dealer_id
)
SELECT dealer_id, root_dealer_id, (list_position(path, root_dealer_id) - 1)::INT AS depth,
    count(*) OVER owners AS group_dealers, coalesce(sum(billed) OVER owners, 0)::DOUBLE AS group_billed
FROM roots LEFT JOIN recent USING (dealer_id)
WINDOW owners AS (PARTITION BY root_dealer_id)
