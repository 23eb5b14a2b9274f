-- Each play once.
SELECT DISTINCT * FROM extract_plays
