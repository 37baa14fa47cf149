-- needs: population_roles
WITH f AS (
  SELECT run_id, id, bool_or(role = 'student') AS s, bool_or(role = 'faculty') AS f
  FROM population_roles GROUP BY run_id, id
)
SELECT run_id, count(*) AS total, count_if(s) AS students, count_if(f) AS faculty,
       count_if(s AND f) AS both, count_if(NOT s AND NOT f) AS other_only
FROM f GROUP BY run_id
