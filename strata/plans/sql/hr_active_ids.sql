-- Active employee IDs of HR responses: BUID of ET_EMP_LIST[] rows whose EMP_STATUS is exactly '3 - Active'.
WITH resp AS (
  SELECT r.run_id, r.source, r.body
  FROM id_responses r JOIN id_sources s ON r.source = s.source
  WHERE r.http_status = 200 AND s.kind = 'hr' AND json_valid(r.body)
), elems AS (
  SELECT run_id, source, unnest(json_extract(body, '$.ET_EMP_LIST[*]')) AS e FROM resp
)
SELECT DISTINCT run_id, source, json_extract_string(e, '$.BUID') AS id
FROM elems
WHERE json_type(e, '$.BUID') = 'VARCHAR' AND json_extract_string(e, '$.BUID') <> ''
  AND json_type(e, '$.EMP_STATUS') = 'VARCHAR' AND json_extract_string(e, '$.EMP_STATUS') = '3 - Active'
