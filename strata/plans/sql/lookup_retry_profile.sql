-- needs: lookup_outcomes
SELECT run_id, role, attempts, status, count(*) AS lookups
FROM lookup_outcomes GROUP BY run_id, role, attempts, status
