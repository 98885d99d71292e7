WITH realms AS (
    SELECT d.*, r.id AS realm_id FROM dealer_master d LEFT JOIN realm_type r ON d.realm_name = r.name
), a AS (
    SELECT dealer_id, count(*) AS ads, avg(coalesce(photo_count, 0)) AS photos_per_ad
    FROM ads_data WHERE create_date > '2024-03-15' GROUP BY dealer_id
), v AS (
    SELECT dealer_id, sum(total_visits)::BIGINT AS visits, sum(total_time_spend)::BIGINT AS time_spent
    FROM dealer_activity WHERE date > '2024-03-15' GROUP BY dealer_id
), h AS (
    SELECT dealer_id, count(*) AS hits FROM omniture_data WHERE hit_date > '2024-03-15' GROUP BY dealer_id
), b AS (
    SELECT dealer_id, coalesce(sum(invoice_amount::DECIMAL(18, 2)), 0)::DOUBLE AS billed,
        count(*) FILTER (payment_date >= payment_due_date + INTERVAL 31 DAY) AS late_invoices
    FROM billing_data WHERE invoice_date > '2024-03-15' GROUP BY dealer_id
), measures AS (
    SELECT dealer_id, realm_id, coalesce(ads, 0) AS ads, coalesce(photos_per_ad, 0) AS photos_per_ad,
        coalesce(visits, 0) AS visits, coalesce(time_spent, 0) AS time_spent, coalesce(hits, 0) AS hits,
        coalesce(billed, 0) AS billed, coalesce(late_invoices, 0) AS late_invoices
    FROM realms
    LEFT JOIN a USING (dealer_id) LEFT JOIN v USING (dealer_id)
    LEFT JOIN h USING (dealer_id) LEFT JOIN b USING (dealer_id)
)
SELECT *,
    (rank() OVER (PARTITION BY realm_id ORDER BY hits) - 1) / count(*) OVER (PARTITION BY realm_id) AS hits_percentile
FROM measures
