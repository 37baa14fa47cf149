-- needs: person_routing
WITH r AS (
  SELECT run_id, buid, row_number() OVER (PARTITION BY run_id ORDER BY buid) AS rk,
         count(*) OVER (PARTITION BY run_id) AS m
  FROM person_routing WHERE route = 'ids_only'
), p AS (
  SELECT *, least(8, m) AS k, m // least(8, m) AS base, m % least(8, m) AS extra FROM r
)
SELECT run_id, buid,
       (CASE WHEN rk <= extra * (base + 1) THEN (rk - 1) // (base + 1) + 1
             ELSE extra + (rk - extra * (base + 1) - 1) // base + 1 END)::INT AS chunk_no
FROM p
