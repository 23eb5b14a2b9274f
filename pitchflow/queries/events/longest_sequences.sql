-- The 15 longest sequences.
SELECT row_number() OVER (ORDER BY n_plays DESC, match_id, possession_seq)::INT AS place, *
FROM play_sequence_summary QUALIFY place <= 15
