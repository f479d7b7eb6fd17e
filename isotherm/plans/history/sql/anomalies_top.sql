-- uses: yearly_history
SELECT list_name,
    row_number() OVER (
        PARTITION BY list_name
        ORDER BY abs(temperature_zscore) DESC, year, city, country,
            latitude_numeric, longitude_numeric
    )::INT AS row_no,
    * EXCLUDE (list_name)
FROM (
    SELECT *, unnest(['all', if(temperature_zscore > 0, 'hot', 'cold')]) AS list_name
    FROM yearly_history WHERE is_anomaly
)
QUALIFY row_no <= 100
