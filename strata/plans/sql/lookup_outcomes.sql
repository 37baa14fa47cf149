-- One outcome per (run, person, role): the lowest attempt answered 200 is used.
WITH l AS (SELECT DISTINCT * FROM term_lookups),
agg AS (
  SELECT run_id, buid, role, max(attempt) AS attempts,
         min(CASE WHEN http_status = 200 THEN attempt END) AS ok_attempt
  FROM l GROUP BY run_id, buid, role
)
SELECT a.run_id, a.buid, a.role,
       CASE WHEN a.ok_attempt IS NULL THEN 'error' ELSE 'ok' END AS status,
       a.attempts::INT AS attempts,
       coalesce(CASE WHEN json_valid(b.body) AND json_type(b.body, '$.data') = 'ARRAY'
                     THEN json_array_length(b.body, '$.data') END, 0)::INT AS term_rows,
       b.body
FROM agg a
LEFT JOIN l b ON b.run_id = a.run_id AND b.buid = a.buid AND b.role = a.role
             AND b.attempt = a.ok_attempt AND b.http_status = 200
