SELECT participant_id, monitoring_date, state, min(minute_ts) AS run_start,
    max(minute_ts) + INTERVAL 1 MINUTE AS run_end
FROM {scored_minutes}
WHERE state <> 'nonwear'
GROUP BY participant_id, monitoring_date, state, period_id
