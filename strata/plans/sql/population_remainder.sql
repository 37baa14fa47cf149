-- needs: population_roles
SELECT run_id, id FROM population_roles GROUP BY run_id, id
HAVING NOT bool_or(role = 'student') AND NOT bool_or(role = 'faculty')
