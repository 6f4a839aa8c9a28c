SELECT unnest(['dau', 'views', 'likes', 'ctr']) AS metric, date, unnest([dau, views, likes, ctr]) AS value,
       period_start, period_end
FROM (SELECT *, min(date) OVER () AS period_start, max(date) OVER () AS period_end FROM $feed_daily_metrics)
