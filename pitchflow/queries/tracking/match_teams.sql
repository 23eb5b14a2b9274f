-- Each team of each match, with its opponent.
SELECT match_id, home_team_id AS team_id, guest_team_id AS opponent_id FROM match_info
UNION ALL
SELECT match_id, guest_team_id, home_team_id FROM match_info
