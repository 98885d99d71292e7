WITH realms AS (
    SELECT d.*, r.id AS realm_id FROM dealer_master d LEFT JOIN realm_type r ON d.realm_name = r.name
), changes AS (
    SELECT *, row_number() OVER history AS row_no,
        coalesce(invoice_amount - lag(invoice_amount) OVER history, 0) AS change
    FROM billing_data
    WHERE dealer_id IS NOT NULL
    WINDOW history AS (
        PARTITION BY dealer_id
        ORDER BY invoice_date, invoice_no, invoice_amount, payment_due_date, payment_date, created_at, last_updated_at
    )
), standing AS (
    SELECT dealer_id, invoice_amount AS standing_amount
    FROM changes
    WHERE change >= 0
    QUALIFY row_no = max(row_no) OVER (PARTITION BY dealer_id)
), parameters AS (
    SELECT dealer_id, realm_id,
        if(realm_id = 1, 'tot_posted_ad_pic_last3mon_per', 'tot_posted_ad_5pic_last3mon_per') AS parameter_name,
        (SELECT coalesce(avg(coalesce(photo_count, 0)), 0) FROM ads_data a
         WHERE a.dealer_id = r.dealer_id AND create_date > '2024-03-15' AND (realm_id = 1 OR photo_count > 5)
        ) AS parameter_value
    FROM realms r WHERE realm_id IN (1, 2, 3)
    UNION ALL
    SELECT dealer_id, realm_id, 'total_days_visit_last3mon',
        (SELECT coalesce(sum(total_visits), 0) FROM dealer_activity a
         WHERE a.dealer_id = r.dealer_id AND date > '2024-03-15')
    FROM realms r WHERE realm_id = 1
    UNION ALL
    SELECT dealer_id, realm_id, 'avg_TimeSpent_60_90',
        (SELECT coalesce(sum(total_time_spend), 0) FROM dealer_activity a
         WHERE a.dealer_id = r.dealer_id AND date > '2024-03-15' AND date < '2024-04-15')
    FROM realms r WHERE realm_id = 1
    UNION ALL
    SELECT dealer_id, realm_id, 'last30_billing_' || threshold, if(standing_amount < threshold, 1, 0)
    FROM realms
    JOIN (VALUES (1, 500), (2, 350), (3, 270), (4, 325)) t (realm_id, threshold) USING (realm_id)
    LEFT JOIN standing USING (dealer_id)
    UNION ALL
    SELECT dealer_id, realm_id, 'on_time_payments_' || greatest(realm_id - 1, 1),
        (SELECT avg(if(payment_date >= payment_due_date + INTERVAL 31 DAY, 0, 1)) FROM billing_data b
         WHERE b.dealer_id = r.dealer_id)
    FROM realms r WHERE realm_id IN (1, 3, 4)
    UNION ALL
    SELECT dealer_id, realm_id, 'clicks_dealer_website_60_90',
        (SELECT count(*) FROM omniture_data h
         WHERE h.dealer_id = r.dealer_id AND hit_date > '2024-03-15' AND hit_date < '2024-04-15')
    FROM realms r WHERE realm_id = 2
)
SELECT dealer_id, realm_id, DATE '2024-05-31' AS event_date, parameter_name, parameter_value FROM parameters
