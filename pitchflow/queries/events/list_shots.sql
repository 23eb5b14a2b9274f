-- Shots in time order, with all their fields.
SELECT row_number() OVER (PARTITION BY match_id ORDER BY event_time, event_id)::INT AS list_no,
    event_id, match_id, event_time, x_position, y_position, x_source_position, y_source_position,
    shot._Player AS shot_at_goal__player,
    shot._Team AS shot_at_goal__team,
    shot._BallPossessionPhase AS shot_at_goal__ball_possession_phase,
    shot._TypeOfShot AS shot_at_goal__type_of_shot,
    shot._ExtendedTypeOfShot AS shot_at_goal__extended_type_of_shot,
    shot._OtherShot AS shot_at_goal__other_shot,
    shot._ShotOrigin AS shot_at_goal__shot_origin,
    shot._SetupOrigin AS shot_at_goal__setup_origin,
    shot._BuildUp AS shot_at_goal__build_up,
    shot._AfterFreeKick AS shot_at_goal__after_free_kick,
    shot._xG AS shot_at_goal__x_g,
    shot._DistanceToGoal AS shot_at_goal__distance_to_goal,
    shot._AngleToGoal AS shot_at_goal__angle_to_goal,
    shot._GoalDistanceGoalkeeper AS shot_at_goal__goal_distance_goalkeeper,
    shot._InsideBox AS shot_at_goal__inside_box,
    shot._AmountOfDefenders AS shot_at_goal__amount_of_defenders,
    shot._Pressure AS shot_at_goal__pressure,
    shot._PlayerSpeed AS shot_at_goal__player_speed,
    shot._ChanceEvaluation AS shot_at_goal__chance_evaluation,
    shot._ShotCondition AS shot_at_goal__shot_condition,
    shot._ShotContribution AS shot_at_goal__shot_contribution,
    shot._SignificanceEvaluation AS shot_at_goal__significance_evaluation,
    shot._SitterContribution AS shot_at_goal__sitter_contribution,
    shot._CounterAttack AS shot_at_goal__counter_attack,
    shot._TakerSetup AS shot_at_goal__taker_setup,
    shot._TakerBallControl AS shot_at_goal__taker_ball_control,
    shot._AssistAction AS shot_at_goal__assist_action,
    shot._AssistShotAtGoal AS shot_at_goal__assist_shot_at_goal,
    shot._AssistTypeShotAtGoal AS shot_at_goal__assist_type_shot_at_goal,
    shot.SuccessfulShot._CurrentResult AS shot_at_goal__successful_shot__current_result,
    shot.SuccessfulShot._GoalZone AS shot_at_goal__successful_shot__goal_zone,
    shot.SuccessfulShot._Assist AS shot_at_goal__successful_shot__assist,
    shot.SuccessfulShot._AssistType AS shot_at_goal__successful_shot__assist_type,
    shot.SuccessfulShot._AssistContribution AS shot_at_goal__successful_shot__assist_contribution,
    shot.SuccessfulShot._Solo AS shot_at_goal__successful_shot__solo,
    shot.SuccessfulShot._DeflectionKeeper AS shot_at_goal__successful_shot__deflection_keeper,
    shot.SuccessfulShot._DeflectionPlayer AS shot_at_goal__successful_shot__deflection_player,
    shot.SuccessfulShot._Error AS shot_at_goal__successful_shot__error,
    shot.SuccessfulShot._RefDecisionEvaluation AS shot_at_goal__successful_shot__ref_decision_evaluation,
    shot.SavedShot._GoalKeeper AS shot_at_goal__saved_shot__goal_keeper,
    shot.SavedShot._SaveType AS shot_at_goal__saved_shot__save_type,
    shot.SavedShot._SaveResult AS shot_at_goal__saved_shot__save_result,
    shot.SavedShot._SaveEvaluation AS shot_at_goal__saved_shot__save_evaluation,
    shot.ShotWide._Placing AS shot_at_goal__shot_wide__placing,
    shot.ShotWide._PitchMarking AS shot_at_goal__shot_wide__pitch_marking,
    shot.ShotWoodWork._Location AS shot_at_goal__shot_wood_work__location,
    shot.BlockedShot._Player AS shot_at_goal__blocked_shot__player,
    shot.BlockedShot._BlockedByOwnTeam AS shot_at_goal__blocked_shot__blocked_by_own_team,
    shot.BlockedShot._GoalPrevented AS shot_at_goal__blocked_shot__goal_prevented
FROM (SELECT *, detail.ShotAtGoal AS shot FROM typed_events WHERE event_type = 'ShotAtGoal')
