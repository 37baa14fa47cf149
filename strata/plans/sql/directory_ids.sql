-- Directory IDs: entity.resources[].attributes.PersonBuid of a body that is an object or a list of objects.
WITH resp AS (
  SELECT r.run_id, r.source, r.body
  FROM id_responses r JOIN id_sources s ON r.source = s.source
  WHERE r.http_status = 200 AND s.kind = 'directory' AND json_valid(r.body)
), objs AS (
  SELECT run_id, source,
         unnest(CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') ELSE [body::JSON] END) AS o
  FROM resp
), res AS (
  SELECT run_id, source, unnest(json_extract(o, '$.entity.resources[*]')) AS r FROM objs
)
SELECT DISTINCT run_id, source, json_extract_string(r, '$.attributes.PersonBuid') AS id
FROM res
WHERE json_type(r, '$.attributes.PersonBuid') = 'VARCHAR' AND json_extract_string(r, '$.attributes.PersonBuid') <> ''
