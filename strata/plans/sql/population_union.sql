-- needs: population_roles
SELECT DISTINCT run_id, id FROM population_roles
