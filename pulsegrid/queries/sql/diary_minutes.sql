-- The worn minutes with movement data within four hours of a diary night, with its verdict.
SELECT participant_id, minute_ts,
    bool_or(at_us >= epoch_us(fell_asleep_at) AND at_us < epoch_us(woke_at)) AS diary_asleep
FROM (SELECT *, epoch_us(minute_ts) AS at_us FROM {minute_signals} WHERE wear AND zc IS NOT NULL)
JOIN sleep_diary USING (participant_id)
WHERE woke_at > fell_asleep_at
    AND at_us >= epoch_us(fell_asleep_at - INTERVAL 4 HOUR)
    AND at_us < epoch_us(woke_at + INTERVAL 4 HOUR)
GROUP BY ALL
