WITH cells AS (
    UNPIVOT (SELECT 'ads_data' AS table_name, row_number() OVER () AS row_no, COLUMNS(*) IS NULL
        FROM ads_data) ON * EXCLUDE (table_name, row_no) INTO NAME column_name VALUE is_null
    UNION ALL
    UNPIVOT (SELECT 'dealer_activity' AS table_name, row_number() OVER () AS row_no, COLUMNS(*) IS NULL
        FROM dealer_activity) ON * EXCLUDE (table_name, row_no) INTO NAME column_name VALUE is_null
    UNION ALL
    UNPIVOT (SELECT 'billing_data' AS table_name, row_number() OVER () AS row_no, COLUMNS(*) IS NULL
        FROM billing_data) ON * EXCLUDE (table_name, row_no) INTO NAME column_name VALUE is_null
    UNION ALL
    UNPIVOT (SELECT 'omniture_data' AS table_name, row_number() OVER () AS row_no, COLUMNS(*) IS NULL
        FROM omniture_data) ON * EXCLUDE (table_name, row_no) INTO NAME column_name VALUE is_null
    UNION ALL
    UNPIVOT (SELECT 'co_op_data' AS table_name, row_number() OVER () AS row_no, COLUMNS(*) IS NULL
        FROM co_op_data) ON * EXCLUDE (table_name, row_no) INTO NAME column_name VALUE is_null
    UNION ALL
    UNPIVOT (SELECT 'dealer_master' AS table_name, row_number() OVER () AS row_no, COLUMNS(*) IS NULL
        FROM dealer_master) ON * EXCLUDE (table_name, row_no) INTO NAME column_name VALUE is_null
    UNION ALL
    UNPIVOT (SELECT 'realm_type' AS table_name, row_number() OVER () AS row_no, COLUMNS(*) IS NULL
        FROM realm_type) ON * EXCLUDE (table_name, row_no) INTO NAME column_name VALUE is_null
    UNION ALL
    UNPIVOT (SELECT 'category' AS table_name, row_number() OVER () AS row_no, COLUMNS(*) IS NULL
        FROM category) ON * EXCLUDE (table_name, row_no) INTO NAME column_name VALUE is_null
    UNION ALL
    UNPIVOT (SELECT 'dealer_rep_manager_mapping' AS table_name, row_number() OVER () AS row_no, COLUMNS(*) IS NULL
        FROM dealer_rep_manager_mapping) ON * EXCLUDE (table_name, row_no) INTO NAME column_name VALUE is_null
    UNION ALL
    UNPIVOT (SELECT 'rep_master' AS table_name, row_number() OVER () AS row_no, COLUMNS(*) IS NULL
        FROM rep_master) ON * EXCLUDE (table_name, row_no) INTO NAME column_name VALUE is_null
    UNION ALL
    UNPIVOT (SELECT 'manager_master' AS table_name, row_number() OVER () AS row_no, COLUMNS(*) IS NULL
        FROM manager_master) ON * EXCLUDE (table_name, row_no) INTO NAME column_name VALUE is_null
), counted AS (
    SELECT *, count(*) FILTER (is_null) OVER (PARTITION BY table_name, row_no) AS nulls_in_row FROM cells
)
SELECT table_name, column_name, count(*) AS table_rows, count(*) FILTER (nulls_in_row = 0) AS complete_rows,
    count(*) FILTER (is_null) AS null_rows, count(*) FILTER (is_null AND nulls_in_row = 1) AS only_null_rows
FROM counted
GROUP BY table_name, column_name
