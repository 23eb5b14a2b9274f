-- Every player of every complete sheet.
SELECT match_id, competition_name, match_day, season, home_team, guest_team, result, kickoff_time,
    t['TeamId'] AS team_id, t['TeamName'] AS team_name, t['Role'] AS team_role, t['LineUp'] AS line_up,
    person_id, first_name, last_name, short_name, try_cast(a['ShirtNumber'] AS BIGINT) AS shirt_number,
    a['PlayingPosition'] AS playing_position, try_cast(a['Starting'] AS BOOLEAN) AS starting,
    try_cast(a['TeamLeader'] AS BOOLEAN) AS team_leader
FROM sheet_people JOIN delivered_matches USING (file_id) WHERE tag = 'Player'
