-- uses: forecast_pairs
SELECT lead_hours,
    count(*) AS num_pairs,
    avg(forecast_temp - observed_temp) AS bias,
    avg(abs(forecast_temp - observed_temp)) AS mae,
    sqrt(avg(pow(forecast_temp - observed_temp, 2))) AS rmse
FROM forecast_pairs
GROUP BY lead_hours
