-- needs: student_source_ids, hr_active_ids, directory_ids
WITH runs AS (SELECT DISTINCT run_id FROM id_responses),
src AS (SELECT source FROM id_sources WHERE enabled),
st AS (SELECT run_id, source, bool_or(http_status <> 200) AS bad FROM id_responses GROUP BY run_id, source),
ids AS (
  SELECT run_id, source, count(*) AS n
  FROM (SELECT * FROM student_source_ids UNION ALL SELECT * FROM hr_active_ids UNION ALL SELECT * FROM directory_ids)
  GROUP BY run_id, source
)
SELECT r.run_id, s.source, CASE WHEN st.bad IS NULL OR st.bad THEN 'failed' ELSE 'empty' END AS reason
FROM runs r CROSS JOIN src s
LEFT JOIN st ON st.run_id = r.run_id AND st.source = s.source
LEFT JOIN ids ON ids.run_id = r.run_id AND ids.source = s.source
WHERE st.bad IS NULL OR st.bad OR ids.n IS NULL
