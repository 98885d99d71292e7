WITH realms AS (
    SELECT d.*, r.id AS realm_id FROM dealer_master d LEFT JOIN realm_type r ON d.realm_name = r.name
)
SELECT invoice_no, dealer_id, realm_id,
    floor((epoch_us(payment_date) - epoch_us(payment_due_date)) / 86400e6)::BIGINT - 30 AS payment_time,
    if(payment_time > 0, payment_time || '.0', 'on time') AS on_time_payments,
    CASE realm_id WHEN 1 THEN 'on_time_payments_1' WHEN 3 THEN 'on_time_payments_2'
        WHEN 4 THEN 'on_time_payments_3' ELSE 'NaN' END AS parameter_name
FROM billing_data LEFT JOIN realms USING (dealer_id)
