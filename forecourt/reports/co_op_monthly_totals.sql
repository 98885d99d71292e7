WITH claims AS (
    SELECT dealer_id, year(co_op_date)::INT AS co_op_year, month(co_op_date)::INT AS co_op_month,
        count(*) AS claims, coalesce(sum(claim_amount::DECIMAL(18, 2)), 0)::DOUBLE AS claimed
    FROM co_op_data
    WHERE dealer_id IS NOT NULL AND co_op_date IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT *,
        (SELECT coalesce(sum(invoice_amount::DECIMAL(18, 2)), 0)::DOUBLE FROM billing_data b
         WHERE b.dealer_id = c.dealer_id AND year(invoice_date) = co_op_year AND month(invoice_date) = co_op_month
        ) AS billed
    FROM claims c
)
SELECT *, CASE WHEN billed > 0 THEN claimed / billed END AS claimed_share FROM compared
