-- uses: decoded_lines
SELECT 'city' AS search_name, entry_id, event_time, raw_line
FROM decoded_lines WHERE contains(raw_line, 'Ostrevane') AND NOT contains(raw_line, 'DEBUG')
UNION ALL
SELECT 'live', entry_id, event_time, raw_line
FROM decoded_lines WHERE regexp_matches(raw_line, 'live|Live')
UNION ALL
SELECT 'anomaly', entry_id, event_time, raw_line
FROM decoded_lines WHERE regexp_matches(raw_line, 'anomal|Anomal')
UNION ALL
SELECT 'message', entry_id, event_time, raw_line
FROM decoded_lines
WHERE event_time IS NOT NULL AND regexp_matches(text['message'], 'Température|température')
