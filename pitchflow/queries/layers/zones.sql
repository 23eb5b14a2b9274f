-- The nine zones, the lane varying fastest.
SELECT unnest(range(1, 10))::INT AS zone_id, unnest([
    'first-third_left', 'first-third_centre', 'first-third_right',
    'second-third_left', 'second-third_centre', 'second-third_right',
    'final-third_left', 'final-third_centre', 'final-third_right'
]) AS zone_label
