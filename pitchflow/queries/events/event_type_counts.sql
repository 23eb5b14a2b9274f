-- Events per type and plays per context.
SELECT 'event_type' AS dimension, event_type AS "label", count(*) AS n_rows FROM typed_events GROUP BY ALL
UNION ALL
SELECT 'play_context', play_context, count(*) FROM extract_plays GROUP BY ALL
