SELECT source, metric, bucket,
       concat_ws(chr(10),
                 printf('Anomaly in %s metric %s', source, metric),
                 printf('Current value %s, a deviation of %.2f%% from the mean',
                        rtrim(rtrim(printf('%.3f', value), '0'), '.'), deviation_pct),
                 'Bucket from ' || bucket || ' UTC',
                 CASE WHEN source = 'feed' THEN 'Dashboard: https://dashboards.example.com/feed' END) AS text
FROM $current_verdicts
WHERE is_anomaly
