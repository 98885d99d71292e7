SELECT * FROM billing_data
WHERE dealer_id IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY dealer_id) = row_number() OVER (
    PARTITION BY dealer_id
    ORDER BY invoice_date, invoice_no, invoice_amount, payment_due_date, payment_date, created_at, last_updated_at
)
