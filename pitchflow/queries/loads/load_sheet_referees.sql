-- Every official of every complete sheet.
SELECT match_id, competition_name, match_day, season, person_id, first_name, last_name, short_name,
    a['Role'] AS "role"
FROM sheet_people JOIN delivered_matches USING (file_id) WHERE tag = 'Referee'
