-- Each event with the alphabetically last of its known children.
SELECT *, list_max(list_filter(
    json_keys(json_merge_patch('{}', to_json(detail))), lambda child: child <> 'DrinksBreak'
)) AS event_type
FROM match_events
