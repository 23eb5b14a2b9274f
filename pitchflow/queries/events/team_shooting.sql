-- Each team's shots, penalties included, beside its opponent's.
WITH shots AS (
    SELECT DISTINCT event_id, match_id, detail.ShotAtGoal IS NULL AS penalty,
        if(penalty, detail.Penalty.ShotAtGoal._Team, detail.ShotAtGoal._Team) AS team_id,
        if(penalty, detail.Penalty.ShotAtGoal._xG, detail.ShotAtGoal._xG) AS chance,
        if(penalty, detail.Penalty.ShotAtGoal.SuccessfulShot IS NOT NULL, detail.ShotAtGoal.SuccessfulShot IS NOT NULL)
            AS scored
    FROM match_events
),
totals AS (
    SELECT match_id, team_id, opponent_id, count(event_id) AS shots, count(*) FILTER (scored) AS goals,
        coalesce(sum(chance), 0) AS xg
    FROM match_teams LEFT JOIN shots USING (match_id, team_id) GROUP BY ALL
)
SELECT t.*, o.shots AS shots_against, o.goals AS goals_against, o.xg AS xg_against
FROM totals t JOIN totals o ON o.match_id = t.match_id AND o.team_id = t.opponent_id
