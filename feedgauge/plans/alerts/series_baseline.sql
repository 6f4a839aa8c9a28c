SELECT *, round_even((value - mean) / nullif(mean, 0) * 100 * 100, 0) / 100 + 0.0 AS deviation_pct,
       $sigma_score > 3 AS is_outside
FROM $recent_series JOIN (SELECT source, metric, mean, std, lower, upper FROM $current_verdicts) USING (source, metric)
