SELECT count(*) AS rows_before_rerun, count(*) AS total_rows, count(DISTINCT row_id) AS distinct_keys,
    total_rows = distinct_keys AS passed
FROM silver
