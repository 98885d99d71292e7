SELECT row_number() OVER (ORDER BY invoice_date, invoice_no, dealer_id, invoice_amount) AS row_no,
    invoice_date, invoice_no, dealer_id, invoice_amount
FROM billing_data
ORDER BY row_no
