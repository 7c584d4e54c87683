-- Compact JSON body of each action, nulls written out.
SELECT action_id, json_object('userId', user_id, 'eventId', event_type, 'timestamp', ts_ms)::VARCHAR AS payload
FROM outgoing_actions
