-- Runs of one carrier among the frames that have a carrier or a dead ball.
WITH carriers AS (
    SELECT match_id, game_section, frame_id, n.team_id, n.person_id
    FROM nearest_to_ball n JOIN ball_track USING (match_id, frame_id)
    WHERE n.team_id <> 'referee' AND ball_distance <= 1.5 AND ball_status = 1 AND coalesce(z, 0) <= 2
    QUALIFY row_number() OVER (PARTITION BY match_id, frame_id ORDER BY distance_rank) = 1
    UNION ALL
    SELECT match_id, game_section, frame_id, NULL, NULL FROM ball_track WHERE ball_status = 0
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY match_id, game_section ORDER BY frame_id)
        - row_number() OVER (PARTITION BY match_id, game_section, person_id ORDER BY frame_id) AS island
    FROM carriers
),
spells AS (
    SELECT match_id, game_section, min(frame_id) AS start_frame, max(frame_id) AS end_frame, count(*) AS num_frames,
        team_id, person_id
    FROM islands GROUP BY match_id, game_section, team_id, person_id, island
)
SELECT *,
    CASE WHEN lead(start_frame) OVER half IS NULL THEN 'end'
         WHEN lead(person_id) OVER half IS NULL THEN 'stoppage'
         WHEN lead(team_id) OVER half = team_id THEN 'pass' ELSE 'lost' END AS outcome,
    lead(person_id) OVER half AS next_person_id
FROM spells
WINDOW half AS (PARTITION BY match_id, game_section ORDER BY start_frame)
QUALIFY person_id IS NOT NULL
