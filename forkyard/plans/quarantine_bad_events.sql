SELECT event_id, event_ts, reason, event_value FROM bt WHERE reason IS NOT NULL
