WITH versions AS (
    SELECT 'ads_data' AS table_name, dealer_id, photo_count AS measure, row_number() OVER newest AS place,
        hash(dealer_id, photo_count, create_date) AS content, first(content) OVER newest AS kept
    FROM ads_data
    WINDOW newest AS (PARTITION BY ad_id ORDER BY created_at DESC, dealer_id DESC, photo_count DESC, create_date DESC)
    UNION ALL
    SELECT 'dealer_activity', dealer_id, total_visits, row_number() OVER newest,
        hash(dealer_id, total_time_spend, total_visits, date) AS content, first(content) OVER newest
    FROM dealer_activity
    WINDOW newest AS (
        PARTITION BY id ORDER BY created_at DESC, dealer_id DESC, total_time_spend DESC, total_visits DESC, date DESC
    )
    UNION ALL
    SELECT 'billing_data', dealer_id, invoice_amount, row_number() OVER newest,
        hash(dealer_id, invoice_amount, invoice_date, payment_due_date, payment_date) AS content,
        first(content) OVER newest
    FROM billing_data
    WINDOW newest AS (
        PARTITION BY invoice_no
        ORDER BY created_at DESC, dealer_id DESC, invoice_amount DESC, invoice_date DESC, payment_due_date DESC,
            payment_date DESC
    )
    UNION ALL
    SELECT 'omniture_data', dealer_id, 1, row_number() OVER newest,
        hash(dealer_id, hit_date, create_date, date, visitor_id, ad_id, page_path) AS content,
        first(content) OVER newest
    FROM omniture_data
    WINDOW newest AS (
        PARTITION BY id
        ORDER BY created_at DESC, dealer_id DESC, hit_date DESC, create_date DESC, date DESC, visitor_id DESC,
            ad_id DESC, page_path DESC
    )
    UNION ALL
    SELECT 'co_op_data', dealer_id, claim_amount, row_number() OVER newest,
        hash(dealer_id, co_op_date, claim_amount, remark) AS content, first(content) OVER newest
    FROM co_op_data
    WINDOW newest AS (
        PARTITION BY id ORDER BY created_at DESC, dealer_id DESC, co_op_date DESC, claim_amount DESC, remark DESC
    )
)
SELECT table_name, dealer_id, count(*) FILTER (place = 1) AS kept_rows,
    count(*) FILTER (place > 1 AND content = kept) AS copy_rows, count(*) FILTER (content != kept) AS superseded_rows,
    round(coalesce(sum(measure), 0), 2) AS total_before,
    round(coalesce(sum(measure) FILTER (place = 1), 0), 2) AS total_after
FROM versions
GROUP BY ALL
