-- Batches whose final attempt finished after the next run's first request.
WITH top AS (
  SELECT batch_id, arg_max(run_id, attempt) AS run_id, arg_max(finished_at, attempt) AS finished_at
  FROM feed_requests GROUP BY batch_id
),
starts AS (SELECT run_id, min(sent_at) AS start FROM feed_requests GROUP BY run_id),
nxt AS (
  SELECT run_id, lead(run_id) OVER (ORDER BY run_id) AS next_run_id,
         lead(start) OVER (ORDER BY run_id) AS next_run_start
  FROM starts
)
SELECT t.batch_id, t.run_id, t.finished_at, n.next_run_id, n.next_run_start
FROM top t JOIN nxt n ON t.run_id = n.run_id
WHERE t.finished_at > n.next_run_start
