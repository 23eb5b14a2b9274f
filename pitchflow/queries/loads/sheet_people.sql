-- Every person on a sheet, with the attributes of the team (t) that they stand under.
SELECT file_id, tag, a, last(if(tag = 'Team', a, NULL) IGNORE NULLS) OVER (PARTITION BY file_id ORDER BY tag_no) AS t,
    a['PersonId'] AS person_id, a['FirstName'] AS first_name, a['LastName'] AS last_name, a['Shortname'] AS short_name
FROM xml_tags WHERE NOT of_event
QUALIFY tag IN ('Player', 'Trainer', 'Referee')
