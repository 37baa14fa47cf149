-- needs: student_source_ids, hr_active_ids, directory_ids
-- Every extracted ID with the role its source gives it.
SELECT DISTINCT i.run_id, i.id,
  CASE WHEN s.kind = 'student_records' THEN 'student'
       WHEN s.kind = 'directory' AND contains(s.request, 'faculty') THEN 'faculty'
       ELSE 'other' END AS role
FROM (SELECT * FROM student_source_ids UNION ALL SELECT * FROM hr_active_ids
      UNION ALL SELECT * FROM directory_ids) i
JOIN id_sources s ON i.source = s.source
