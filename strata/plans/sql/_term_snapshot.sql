-- needs: term_shred
-- The shredded elements of the latest usable response: status 200 and a body object holding
-- a data array (or data.query.rows); ties on fetched_at go to the higher response_id.
WITH u AS (
  SELECT response_id, fetched_at FROM term_feed
  WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND (json_type(body, '$.data') = 'ARRAY'
         OR (json_type(body, '$.data') = 'OBJECT' AND json_type(body, '$.data.query.rows') = 'ARRAY'))
)
SELECT s.* FROM term_shred s
WHERE s.response_id = (SELECT response_id FROM u ORDER BY fetched_at DESC, response_id DESC LIMIT 1)
