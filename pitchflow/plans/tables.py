"""Warehouse table names."""

# Loaded from the source feeds.
POSITIONS = "raw_positions"
MATCHES = "match_info"
PLAYERS = "players"
REFEREES = "referees"
STAFF = "staff"
EVENTS = "match_events"
FLAT_EVENTS = "raw_events"
PLAYS = "raw_plays"
SEQUENCES = "possession_sequences"

# Derived from the tracking data.
BRONZE = "bronze_positions"
SILVER = "silver_positions"
POSSESSIONS = "gold_possessions_all"
STAGES = "gold_possession_zones"
PLAY_STATES = "gold_play_state"
LIVE_POSSESSIONS = "gold_possessions"
FINDINGS = "quality_findings"
REPAIRED_POSITIONS = "repaired_positions"
REPAIR_COUNTS = "repair_counts"
TEAM_REPORT = "team_half_report"

# Counts, changes and quarantined records from the latest batch.
POSITION_COUNTS = "position_counts"
POSITION_CHANGES = "position_changes"
MATCH_CHANGES = "match_changes"
NEW_EVENTS = "new_events"
STALE_MATCHES = "stale_matches"
REJECTED_POSITIONS = "rejected_positions"
REJECTED_SHEETS = "rejected_sheets"
REJECTED_EVENTS = "rejected_events"
CUT_OFF_EVENT_FILES = "cut_off_event_files"
INCOMPLETE_POSITIONS = "incomplete_positions"
INCOMPLETE_MATCHES = "incomplete_matches"
