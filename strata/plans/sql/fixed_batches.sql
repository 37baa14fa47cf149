-- needs: person_routing
SELECT run_id, buid, ((row_number() OVER (PARTITION BY run_id ORDER BY buid) - 1) // 100 + 1)::INT AS batch_no
FROM person_routing WHERE route = 'ids_only'
