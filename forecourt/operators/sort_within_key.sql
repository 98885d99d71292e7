SELECT dealer_id, row_number() OVER (PARTITION BY dealer_id ORDER BY create_date, id) AS row_no, id, create_date
FROM omniture_data
WHERE dealer_id IS NOT NULL
