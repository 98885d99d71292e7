SELECT * EXCLUDE (co_op_date), year(co_op_date)::INT AS co_op_year, month(co_op_date)::INT AS co_op_month
FROM co_op_data
