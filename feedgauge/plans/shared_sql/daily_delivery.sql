-- The number of the daily delivery that brings an event, as an expression.
CAST(CASE WHEN arrived_at < TIMESTAMP '2024-01-14 10:58:00' THEN 1
          WHEN arrived_at < TIMESTAMP '2024-01-15 10:58:00' THEN 2
          WHEN arrived_at < TIMESTAMP '2024-01-16 10:58:00' THEN 3
          ELSE 4 END AS BIGINT)
