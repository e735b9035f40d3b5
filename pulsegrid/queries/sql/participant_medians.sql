SELECT participant_id, metric, median(value) AS value
FROM {reported_values}
WHERE value IS NOT NULL
GROUP BY ALL
