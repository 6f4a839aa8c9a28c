-- The scheduler's log with UTC times.
SELECT attempt_id, job, outcome, make_timestamp(epoch_us(scheduled_at)) AS scheduled_at,
       make_timestamp(epoch_us(started_at)) AS started_at
FROM job_runs
