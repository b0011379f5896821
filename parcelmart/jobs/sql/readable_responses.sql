-- The fleet API's responses with their `document`, which is null unless the body is one JSON object.
SELECT row_id, extract_date, CASE WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN try_cast(body AS JSON) END AS document
FROM vehicle_responses
