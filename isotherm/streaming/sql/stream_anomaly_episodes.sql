-- uses: scored_polls
WITH anomalies AS (
    SELECT location_name, if(temperature_zscore > 0, 'hot', 'cold') AS side,
        poll_time, temperature_zscore,
        poll_time > lag(poll_time) OVER (
            PARTITION BY location_name, temperature_zscore > 0 ORDER BY poll_time
        ) + INTERVAL 60 MINUTE AS follows_pause
    FROM scored_polls
    WHERE poll_id IS NOT NULL AND is_anomaly AND location_name IS NOT NULL
)
SELECT location_name, side,
    min(poll_time) AS started_at,
    max(poll_time) AS ended_at,
    count(*) AS num_polls,
    arg_max(temperature_zscore, abs(temperature_zscore)) AS peak_zscore
FROM (
    SELECT *, count(*) FILTER (follows_pause) OVER (
        PARTITION BY location_name, side ORDER BY poll_time
    ) AS episode
    FROM anomalies
)
GROUP BY location_name, side, episode
