-- The player of each team and half who starts farthest from the halfway line.
SELECT * FROM opening_positions
QUALIFY 1 = row_number() OVER (
    PARTITION BY match_id, game_section, team_id ORDER BY round(abs(avg_x), 6) DESC NULLS LAST, person_id
)
