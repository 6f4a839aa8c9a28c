SELECT start_day, day, count(*) AS users FROM $distinct_user_days GROUP BY start_day, day
