WITH {{staged}}
SELECT request_id, batch_id, location, status, reason FROM classified WHERE reason IS NOT NULL
