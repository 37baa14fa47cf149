-- Every object course of every object term group of a successful page, with positions,
-- its group's termDetails and its own v2.
WITH p AS (
  SELECT page_id, run_id, fetched_at, body FROM course_pages
  WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY' AND json_array_length(body) > 0
), g AS (
  SELECT page_id, run_id, fetched_at,
         unnest(generate_series(1, json_array_length(body)::BIGINT))::INT AS group_pos,
         unnest(json_extract(body, '$[*]')) AS grp
  FROM p
), c AS (
  SELECT page_id, run_id, fetched_at, group_pos, json_extract(grp, '$.termDetails') AS td,
         json_extract(grp, '$.courses') AS cs
  FROM g WHERE json_type(grp) = 'OBJECT' AND json_type(grp, '$.courses') = 'ARRAY' AND json_array_length(grp, '$.courses') > 0
), items AS (
  SELECT page_id, run_id, fetched_at, group_pos, td,
         unnest(generate_series(1, json_array_length(cs)::BIGINT))::INT AS course_pos,
         unnest(json_extract(cs, '$[*]')) AS course
  FROM c
)
SELECT * FROM items WHERE json_type(course) = 'OBJECT'
