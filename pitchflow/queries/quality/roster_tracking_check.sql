-- Persons on whom tracking and match sheet disagree.
WITH tracked AS (
    SELECT match_id, person_id, team_id AS tracked_team_id, count(DISTINCT frame_id) AS frames
    FROM raw_positions WHERE team_id NOT IN ('BALL', 'referee') GROUP BY ALL
),
listed AS (SELECT DISTINCT match_id, person_id, team_id AS sheet_team_id, starting FROM match_players)
SELECT match_id, person_id,
    CASE WHEN sheet_team_id IS NULL THEN 'not_on_sheet'
         WHEN sheet_team_id <> tracked_team_id THEN 'wrong_team'
         WHEN tracked_team_id IS NULL AND starting THEN 'starter_not_tracked' END AS issue,
    tracked_team_id, sheet_team_id, coalesce(frames, 0) AS n_frames
FROM tracked FULL JOIN listed USING (match_id, person_id)
WHERE issue IS NOT NULL
    AND match_id IN (SELECT match_id FROM raw_positions INTERSECT SELECT match_id FROM match_players)
