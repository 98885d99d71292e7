WITH gaps AS (
    SELECT dealer_id, visitor_id, hit_date,
        hit_date > lag(hit_date) OVER (PARTITION BY dealer_id, visitor_id ORDER BY hit_date) + INTERVAL 30 MINUTE
            AS starts_anew
    FROM omniture_data
    WHERE dealer_id IS NOT NULL AND visitor_id IS NOT NULL AND hit_date IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (starts_anew) OVER (PARTITION BY dealer_id, visitor_id ORDER BY hit_date) AS session_no
    FROM gaps
)
SELECT dealer_id, visitor_id, min(hit_date) AS session_start, max(hit_date) AS session_end, count(*) AS hits
FROM numbered
GROUP BY dealer_id, visitor_id, session_no
