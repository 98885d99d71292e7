WITH days AS (
    SELECT dealer_id, rep_id, manager_id, assigned_date FROM dealer_rep_manager_mapping
    WHERE dealer_id IS NOT NULL AND assigned_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dealer_id, assigned_date ORDER BY rep_id DESC, manager_id DESC) = 1
), runs AS (
    SELECT *, lead(assigned_date) OVER history - 1 AS last_day,
        row_number() OVER history
            - row_number() OVER (PARTITION BY dealer_id, rep_id, manager_id ORDER BY assigned_date) AS run
    FROM days
    WINDOW history AS (PARTITION BY dealer_id ORDER BY assigned_date)
)
SELECT dealer_id, rep_id, manager_id, min(assigned_date) AS valid_from,
    if(count(last_day) = count(*), max(last_day), NULL) AS valid_to
FROM runs
GROUP BY dealer_id, rep_id, manager_id, run
