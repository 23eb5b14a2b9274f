-- The latest usable sheet of each delivered match.
SELECT * FROM delivered_matches
WHERE match_id IS NOT NULL AND home_team_id IS NOT NULL AND guest_team_id IS NOT NULL
QUALIFY file_id = max(file_id) OVER (PARTITION BY match_id)
