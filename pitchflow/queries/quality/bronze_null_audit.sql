-- Nulls per bronze column.
WITH counts AS (SELECT count(*) AS total, count(*) - count(COLUMNS(*)) FROM bronze_positions)
SELECT column_name, n_null, round((100 * n_null / nullif(total, 0))::DECIMAL(18, 11), 2)::DOUBLE AS null_pct,
    CASE n_null WHEN 0 THEN 'clean' WHEN total THEN 'all null' ELSE 'has nulls' END AS status
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (total)) INTO NAME column_name VALUE n_null)
