-- uses: yearly_history, history_profile, anomaly_distribution, extreme_years_top, warming_by_band
-- uses: trend_extremes_top, hemisphere_stats, hemisphere_anomalies, hemisphere_warming
-- uses: current_snapshot_etl, current_by_band, current_by_hemisphere
SELECT 'history_etl' AS output_name, 'history' AS stage, count(*) AS row_count FROM yearly_history
UNION ALL SELECT 'history_profile', 'history', count(*) FROM history_profile
UNION ALL SELECT 'anomaly_distribution', 'history', count(*) FROM anomaly_distribution
UNION ALL SELECT 'extreme_years_top', 'history', count(*) FROM extreme_years_top
UNION ALL SELECT 'warming_by_band', 'history', count(*) FROM warming_by_band
UNION ALL SELECT 'trend_extremes_top', 'history', count(*) FROM trend_extremes_top
UNION ALL SELECT 'hemisphere_stats', 'history', count(*) FROM hemisphere_stats
UNION ALL SELECT 'hemisphere_anomalies', 'history', count(*) FROM hemisphere_anomalies
UNION ALL SELECT 'hemisphere_warming', 'history', count(*) FROM hemisphere_warming
UNION ALL SELECT 'current_snapshot_etl', 'current', count(*) FROM current_snapshot_etl
UNION ALL SELECT 'current_by_band', 'current', count(*) FROM current_by_band
UNION ALL SELECT 'current_by_hemisphere', 'current', count(*) FROM current_by_hemisphere
