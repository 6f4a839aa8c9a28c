SELECT * FROM $recent_series SEMI JOIN (SELECT * FROM $current_verdicts WHERE is_anomaly) USING (source, metric)
