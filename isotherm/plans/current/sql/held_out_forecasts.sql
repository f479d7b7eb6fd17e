-- The pairs of the newest 24 hours, on which the correction is proven.
-- uses: forecast_pairs
SELECT response_id, step_no, forecast_time, lead_hours, forecast_temp, observed_temp
FROM forecast_pairs
QUALIFY forecast_time > max(forecast_time) OVER () - INTERVAL 24 HOUR
