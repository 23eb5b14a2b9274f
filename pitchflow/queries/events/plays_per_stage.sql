-- The plays and shots whose frame falls in each stage.
WITH actions AS (
    SELECT event_id, match_id, frame_id, team, evaluation, 'play' AS kind FROM framed_plays
    UNION ALL
    SELECT DISTINCT event_id, match_id, calculated_frame, detail.ShotAtGoal._Team, NULL, 'shot' FROM match_events
)
SELECT s.match_id, game_section, stage_id, team_id, possession_zone,
    count(*) FILTER (kind = 'play' AND team = team_id) AS n_plays,
    count(*) FILTER (team = team_id AND evaluation = 'successfullyCompleted') AS n_completed,
    count(*) FILTER (kind = 'play' AND team <> team_id) AS n_other_team_plays,
    count(*) FILTER (kind = 'shot' AND team = team_id) AS n_shots
FROM gold_possession_zones s
LEFT JOIN actions a ON a.match_id = s.match_id AND frame_id BETWEEN start_frame AND end_frame
GROUP BY ALL
