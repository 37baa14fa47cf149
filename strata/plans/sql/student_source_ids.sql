-- Person IDs of student-records responses: CAMPUS_ID strings of data[] (or data.query.rows[]).
WITH resp AS (
  SELECT r.run_id, r.source, r.body
  FROM id_responses r JOIN id_sources s ON r.source = s.source
  WHERE r.http_status = 200 AND s.kind = 'student_records' AND json_valid(r.body)
), elems AS (
  SELECT run_id, source,
         unnest(CASE WHEN json_type(body, '$.data') = 'ARRAY' THEN json_extract(body, '$.data[*]')
                     ELSE json_extract(body, '$.data.query.rows[*]') END) AS e
  FROM resp
)
SELECT DISTINCT run_id, source, json_extract_string(e, '$.CAMPUS_ID') AS id
FROM elems
WHERE json_type(e, '$.CAMPUS_ID') = 'VARCHAR' AND json_extract_string(e, '$.CAMPUS_ID') <> ''
