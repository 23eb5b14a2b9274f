-- The plays at the six paths. They pass through JSON because their structs differ from path to path.
WITH found AS (
    SELECT * EXCLUDE (detail),
        unnest(['direct', 'KickOff', 'FreeKick', 'CornerKick', 'GoalKick', 'ThrowIn']) AS play_context,
        unnest([
            to_json(detail.Play), to_json(detail.KickOff.Play), to_json(detail.FreeKick.Play),
            to_json(detail.CornerKick.Play), to_json(detail.GoalKick.Play), to_json(detail.ThrowIn.Play)
        ]) AS play
    FROM match_events
)
SELECT event_id, match_id, event_time, x_position, y_position, x_source_position, y_source_position, play_context,
    play ->> '_Player' AS player, play ->> '_Recipient' AS recipient, play ->> '_Team' AS team,
    (play ->> '_BallPossessionPhase')::BIGINT AS ball_possession_phase, play ->> '_Evaluation' AS evaluation,
    (play ->> '_PlayAngle')::DOUBLE AS play_angle, play ->> '_Height' AS height, play ->> '_Distance' AS distance,
    (play ->> '_FromOpenPlay')::BOOLEAN AS from_open_play, (play ->> '_SemiField')::BOOLEAN AS semi_field,
    (play ->> '_PenaltyBox')::BOOLEAN AS penalty_box, (play ->> '_FlatCross')::BOOLEAN AS flat_cross,
    play ->> '_PlayOrigin' AS play_origin, play ->> '_Rotation' AS play_rotation,
    play ->> '_GoalKeeperAction' AS goalkeeper_action,
    (play ->> '$.Pass._FreeKickLayup')::BOOLEAN AS pass_free_kick_layup,
    play ->> '$.Pass._Direction' AS pass_direction, play ->> '$.Pass._OneTwo' AS pass_one_two,
    play ->> '$.Cross._Side' AS cross_side, play ->> '$.Cross._GoalKeeper' AS cross_goalkeeper,
    play ->> '$.Cross._GoalKeeperInterference' AS cross_goalkeeper_interference
FROM found WHERE play IS NOT NULL
