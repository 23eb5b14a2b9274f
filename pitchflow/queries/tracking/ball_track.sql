-- The ball's row of each frame, once.
SELECT DISTINCT * FROM raw_positions WHERE team_id = 'BALL'
