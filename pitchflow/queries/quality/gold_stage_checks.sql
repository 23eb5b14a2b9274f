-- The invariants of each half of the stage table.
WITH marked AS (
    SELECT *, team_id <> lag(team_id) OVER (PARTITION BY match_id, game_section ORDER BY stage_id) AS changed
    FROM gold_possession_zones
),
expected AS (
    SELECT *, 1 + count(*) FILTER (changed) OVER (PARTITION BY match_id, game_section ORDER BY stage_id) AS expected_id
    FROM marked
)
SELECT match_id, game_section, count(*) AS n_stages, count(DISTINCT possession_id) AS n_possessions,
    min(stage_id) = 1 AND max(stage_id) = count(DISTINCT stage_id) AS stage_ids_ok,
    min(possession_id) = 1 AND max(possession_id) = count(DISTINCT possession_id) AS possession_ids_ok,
    count(*) FILTER (possession_id <> expected_id) AS id_mismatches,
    count(*) FILTER (active_frames + interruption_frames <> num_frames) AS unbalanced_stages,
    count(*) FILTER (
        match_id || game_section || team_id || opponent_id IS NULL
        OR possession_id + stage_id + start_frame + end_frame + num_frames + duration_sec IS NULL
    ) AS null_key_stages
FROM expected GROUP BY ALL
