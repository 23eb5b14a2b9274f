-- The players' bronze rows per zone, by raw and by normalised coordinates.
WITH binned AS (
    SELECT pitch_zone AS normalised,
        CASE WHEN x < 35 THEN 'first' WHEN x < 70 THEN 'second' ELSE 'final' END || '-third_'
        || CASE WHEN y < 68 / 3 THEN 'left' WHEN y < 136 / 3 THEN 'centre' ELSE 'right' END AS "raw"
    FROM bronze_positions WHERE team_id NOT IN ('BALL', 'referee')
)
SELECT 'raw' AS coordinates, "raw" AS pitch_zone, count(*) AS n_rows FROM binned GROUP BY ALL
UNION ALL
SELECT 'normalised', normalised, count(*) FROM binned GROUP BY ALL
