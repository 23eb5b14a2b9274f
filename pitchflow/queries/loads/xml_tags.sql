-- Every opening tag inside a complete MatchInformation or Event element, with its attributes as a map.
WITH documents AS (
    SELECT file_id, regexp_extract_all(xml_text, '(?s)<MatchInformation[\s>].*?</MatchInformation>') AS found
    FROM sheet_files
    UNION ALL
    SELECT file_id, regexp_extract_all(xml_text, '(?s)<Event\s[^>]*?(/>|>.*?</Event>)') FROM event_files
),
elements AS (
    SELECT file_id, generate_subscripts(found, 1) AS element_no, regexp_extract_all(unnest(found), '<[^>]*>') AS texts
    FROM documents
),
tags AS (
    SELECT file_id, element_no, starts_with(texts[1], '<Event') AS of_event,
        generate_subscripts(texts, 1) AS tag_no, unnest(texts) AS "text"
    FROM elements
)
SELECT file_id, element_no, of_event, tag_no, regexp_extract("text", '^<(\w+)', 1) AS tag,
    sum(CASE WHEN "text" LIKE '</%' THEN -1 WHEN "text" LIKE '%/>' THEN 0 ELSE 1 END) OVER (
        PARTITION BY of_event, file_id, element_no ORDER BY tag_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS depth,
    map(
        regexp_extract_all("text", '([\w-]+)="([^"]*)"', 1),
        list_transform(regexp_extract_all("text", '([\w-]+)="([^"]*)"', 2), lambda v: replace(replace(replace(replace(
            replace(v, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'))
    ) AS a
FROM tags QUALIFY tag <> ''
