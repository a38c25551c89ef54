SELECT id, event_ts, event_type, event_value FROM bonus_events WHERE id > -1 ORDER BY id LIMIT 15000
