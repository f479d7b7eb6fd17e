-- uses: yearly_history
SELECT anomaly_status, count(*) AS record_count,
    row_number() OVER (ORDER BY count(*) DESC, anomaly_status)::INT AS row_no
FROM yearly_history
GROUP BY anomaly_status
