-- uses: readable_responses
SELECT row_id, extract_date, (generate_subscripts(elements, 1) - 1)::INTEGER AS position, unnest(elements) AS element
FROM (SELECT *, json_extract(document, '$.data[*]') AS elements FROM readable_responses)
