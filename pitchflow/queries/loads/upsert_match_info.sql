-- The latest delivered matches, and the stored ones that they do not replace.
SELECT * EXCLUDE (file_id), if(match_id IN (SELECT match_id FROM match_info), 'updated', 'inserted') AS "action",
    file_id
FROM latest_matches
UNION ALL
SELECT *, 'kept', NULL FROM match_info ANTI JOIN latest_matches USING (match_id)
