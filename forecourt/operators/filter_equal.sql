SELECT * FROM billing_data
WHERE dealer_id = (
    SELECT dealer_id FROM omniture_data WHERE dealer_id IS NOT NULL
    GROUP BY dealer_id ORDER BY count(*) DESC, dealer_id LIMIT 1
)
