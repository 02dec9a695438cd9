SELECT reading_id, rule_id, rule_set, alert_type, timestamp, location, value,
       row_number() OVER (PARTITION BY reading_id, rule_set
                          ORDER BY priority NULLS LAST, rule_id) = 1 AS is_first
FROM archive UNPIVOT (value FOR metric IN (temperature_c, humidity, pressure_mb, wind_kph))
JOIN alert_rules USING (metric)
WHERE NOT isnan(threshold)
  AND (comparison = '>' AND value > threshold OR comparison = '<' AND value < threshold)
