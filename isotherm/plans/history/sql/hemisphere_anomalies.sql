-- uses: yearly_history
SELECT if(latitude_numeric > 0, 'Northern', 'Southern') AS hemisphere,
    anomaly_status, count(*) AS record_count
FROM yearly_history
WHERE latitude_numeric <> 0
GROUP BY ALL
