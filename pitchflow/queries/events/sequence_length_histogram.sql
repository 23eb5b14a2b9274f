-- Sequences per length.
SELECT n_plays, count(*) AS n_sequences FROM play_sequence_summary GROUP BY ALL
