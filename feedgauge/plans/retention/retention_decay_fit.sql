WITH cells AS (
    SELECT start_day, day_n, count(*) AS users, max(count(*)) OVER (PARTITION BY start_day) AS cohort_size
    FROM $distinct_user_days
    WHERE day < DATE '2024-01-16'
    GROUP BY start_day, day_n
), lines AS (
    SELECT start_day, cohort_size, count(*) AS points, regr_slope(ln(users / cohort_size), ln(day_n)) AS slope,
           exp(regr_intercept(ln(users / cohort_size), ln(day_n))) AS fit_day_1
    FROM cells
    WHERE day_n > 0
    GROUP BY start_day, cohort_size
)
SELECT start_day, cohort_size, points, fit_day_1, fit_day_1 * pow(7, slope) AS fit_day_7,
       fit_day_1 * pow(30, slope) AS fit_day_30
FROM lines
WHERE points >= 3
