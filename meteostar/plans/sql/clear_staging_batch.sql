WITH {{staged}}
SELECT request_id, batch_id FROM staged
WHERE batch_id <> (SELECT min(batch_id) FROM weather_responses)
