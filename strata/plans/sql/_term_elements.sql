-- Envelope rows of every term feed body that is a JSON object, with 1-based positions.
WITH b AS (
  SELECT response_id, fetched_at, http_status, body FROM term_feed
  WHERE json_valid(body) AND json_type(body) = 'OBJECT'
), arr AS (
  SELECT response_id, fetched_at, http_status,
         CASE WHEN json_type(body, '$.data') = 'ARRAY' THEN json_extract(body, '$.data')
              WHEN json_type(body, '$.data') = 'OBJECT' AND json_type(body, '$.data.query.rows') = 'ARRAY'
              THEN json_extract(body, '$.data.query.rows') END AS a
  FROM b
)
SELECT response_id, fetched_at, http_status,
       unnest(generate_series(1, json_array_length(a)::BIGINT))::INT AS position,
       unnest(json_extract(a, '$[*]')) AS e
FROM arr WHERE a IS NOT NULL AND json_array_length(a) > 0
