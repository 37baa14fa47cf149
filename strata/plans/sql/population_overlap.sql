-- needs: population_roles
SELECT run_id, id FROM population_roles GROUP BY run_id, id
HAVING bool_or(role = 'student') AND bool_or(role = 'faculty')
