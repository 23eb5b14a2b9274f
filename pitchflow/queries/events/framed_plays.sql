-- Each play once, with the frame that the provider calculated for it.
SELECT DISTINCT p.*, calculated_frame AS frame_id FROM extract_plays p JOIN match_events USING (event_id)
