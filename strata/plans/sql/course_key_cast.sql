-- needs: _course_items
-- Typed course keys: integers (or digit strings after trimming) in the 32-bit range;
-- session codes up to 3 characters; the first failing key names the rejection.
WITH k AS (
  SELECT page_id, group_pos, course_pos,
         coalesce(json_extract_string(td, '$.academicCareer'), '') AS academic_career,
         json_type(td, '$.term.code') AS tc_type, json_extract_string(td, '$.term.code') AS tc,
         json_type(course, '$.v2.courseId') AS ci_type, json_extract_string(course, '$.v2.courseId') AS ci,
         coalesce(json_extract_string(course, '$.v2.sessionCode'), '') AS session_code
  FROM _course_items
), t AS (
  SELECT *,
    CASE WHEN tc_type IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(tc AS INTEGER)
         WHEN tc_type = 'VARCHAR' AND regexp_full_match(tc, '\s*[+-]?[0-9]+\s*')
              THEN TRY_CAST(trim(tc, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS INTEGER) END AS term_code_i,
    CASE WHEN ci_type IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(ci AS INTEGER)
         WHEN ci_type = 'VARCHAR' AND regexp_full_match(ci, '\s*[+-]?[0-9]+\s*')
              THEN TRY_CAST(trim(ci, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS INTEGER) END AS course_id_i
  FROM k
), r AS (
  SELECT *, CASE WHEN term_code_i IS NULL THEN 'term_code' WHEN course_id_i IS NULL THEN 'course_id'
                 WHEN length(session_code) > 3 THEN 'session_code' END AS reject_reason
  FROM t
)
SELECT page_id, group_pos, course_pos, academic_career,
       CASE WHEN reject_reason IS NULL THEN term_code_i END AS term_code,
       CASE WHEN reject_reason IS NULL THEN course_id_i END AS course_id,
       session_code, reject_reason
FROM r
