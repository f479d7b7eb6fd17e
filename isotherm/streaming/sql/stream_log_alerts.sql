-- uses: log_entries, log_error_ratio, log_service_volume
SELECT 'error_ratio' AS alert_rule, service, window_start, error_ratio AS observed
FROM log_error_ratio WHERE is_alert
UNION ALL
SELECT 'critical', service, window_start, count(*)
FROM log_entries WHERE level = 'CRITICAL' GROUP BY service, window_start
UNION ALL
SELECT 'traffic', service, window_start, entry_count
FROM log_service_volume WHERE entry_count > 100
