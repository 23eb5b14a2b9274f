-- Each side's share of the live-ball rows.
WITH counts AS (
    SELECT match_id,
        nullif(count(*) FILTER (ball_possession = 1), 0) AS home,
        nullif(count(*) FILTER (ball_possession = 2), 0) AS guest
    FROM raw_positions WHERE team_id = 'BALL' AND ball_status = 1 GROUP BY ALL
)
SELECT match_id, match_title, home_team_id, guest_team_id,
    100 * home / (home + guest) AS home_pct, 100 * guest / (home + guest) AS guest_pct
FROM counts JOIN match_info USING (match_id)
