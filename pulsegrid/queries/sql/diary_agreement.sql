SELECT entry_id, d.participant_id,
    (epoch_us(woke_at) - epoch_us(fell_asleep_at)) / 60000000 AS diary_minutes,
    count(*) FILTER (state = 'sleep') AS sleep_minutes,
    count(*) FILTER (state = 'wake') AS wake_minutes,
    count(*) FILTER (state = 'nonwear') AS nonwear_minutes,
    sleep_minutes / nullif(sleep_minutes + wake_minutes, 0) AS agreement
FROM sleep_diary d
LEFT JOIN {minute_states} m ON m.participant_id = d.participant_id
    AND epoch_us(minute_ts) >= epoch_us(fell_asleep_at) AND epoch_us(minute_ts) < epoch_us(woke_at)
WHERE woke_at > fell_asleep_at
GROUP BY entry_id, d.participant_id, diary_minutes
