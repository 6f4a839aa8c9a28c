WITH activity AS $cohort_activity
SELECT cell.start_day, cell.day - cell.start_day AS day_n, cell.users / cohort.users AS retention,
       CAST(round_even(retention * 100, 0) AS BIGINT) || '%' AS label, least(retention / 0.4, 1) AS shade
FROM activity cell JOIN activity cohort ON cohort.start_day = cell.start_day AND cohort.day = cell.start_day
