-- Each listing with the player's time on the pitch and what they did in that match, summed per season.
WITH logged AS (SELECT DISTINCT ON (event_id) * FROM match_events),
shots AS (
    SELECT match_id, event_time, detail.ShotAtGoal._Team AS team, detail.ShotAtGoal._Player AS player,
        detail.ShotAtGoal._xG AS chance, detail.ShotAtGoal.SuccessfulShot IS NOT NULL AS scored
    FROM logged WHERE detail.ShotAtGoal IS NOT NULL
    UNION ALL
    SELECT match_id, event_time, detail.Penalty.ShotAtGoal._Team, detail.Penalty.ShotAtGoal._Player,
        detail.Penalty.ShotAtGoal._xG, detail.Penalty.ShotAtGoal.SuccessfulShot IS NOT NULL
    FROM logged WHERE detail.ShotAtGoal IS NULL AND detail.Penalty.ShotAtGoal IS NOT NULL
),
named AS (
    SELECT match_id, event_time, detail.Substitution._PlayerIn AS comes, detail.Substitution._PlayerOut AS goes,
        if(detail.Caution._CardColor = 'red', detail.Caution._Player, NULL) AS sent_off,
        detail.TacklingGame._Winner AS winner, detail.TacklingGame._Loser AS loser
    FROM logged
),
listed AS (
    SELECT match_id, season, team_id, person_id, starting IS TRUE AS starts,
        min(event_time) FILTER (comes = person_id) AS came_on,
        min(event_time) FILTER (person_id IN (goes, sent_off)) AS went_off,
        count(*) FILTER (winner = person_id) AS won, count(*) FILTER (loser = person_id) AS lost
    FROM (SELECT DISTINCT * FROM match_players) LEFT JOIN named USING (match_id) GROUP BY ALL
),
shooting AS (
    SELECT match_id, person_id, count(*) FILTER (own) AS shots, count(*) FILTER (own AND scored) AS goals,
        sum(chance) FILTER (own) AS xg, sum(chance) FILTER (present AND team = team_id) AS xg_for,
        sum(chance) FILTER (present AND team <> team_id) AS xg_against
    FROM (
        SELECT *, player = person_id AS own,
            (starts OR event_time >= came_on) AND (event_time >= went_off) IS NOT TRUE AS present
        FROM listed LEFT JOIN shots USING (match_id)
    ) GROUP BY ALL
),
passing AS (
    SELECT match_id, player AS person_id, count(*) AS plays,
        count(*) FILTER (evaluation = 'successfullyCompleted') AS completed
    FROM (SELECT DISTINCT * FROM extract_plays) GROUP BY ALL
)
SELECT season, team_id, person_id, count(*) FILTER (starts) AS n_starts,
    count(*) FILTER (starts OR came_on IS NOT NULL) AS n_appearances,
    coalesce(sum(plays), 0)::BIGINT AS n_plays, coalesce(sum(completed), 0)::BIGINT AS n_completed,
    sum(shots)::BIGINT AS shots, sum(goals)::BIGINT AS goals, coalesce(sum(xg), 0) AS xg,
    sum(won)::BIGINT AS duels_won, sum(lost)::BIGINT AS duels_lost,
    coalesce(sum(xg_for), 0) AS xg_for, coalesce(sum(xg_against), 0) AS xg_against
FROM listed JOIN shooting USING (match_id, person_id) LEFT JOIN passing USING (match_id, person_id)
GROUP BY ALL
