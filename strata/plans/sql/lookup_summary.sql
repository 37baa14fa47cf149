-- needs: lookup_outcomes
SELECT run_id, role, count(*) AS queried,
       count_if(status = 'ok' AND term_rows > 0) AS with_terms,
       count_if(term_rows = 0) AS empty,
       count_if(status = 'error') AS errors,
       sum(term_rows)::BIGINT AS total_terms
FROM lookup_outcomes GROUP BY run_id, role
