WITH days AS (
    SELECT participant_id, minute_ts::DATE AS date, count(*) AS grid_minutes,
        count(*) FILTER (wear) AS minute_wear_min
    FROM {minute_signals}
    GROUP BY ALL
)
SELECT days.*, coalesce(adherence_weartime_24hr, 0) AS beat_wear_min,
    beat_wear_min - minute_wear_min AS difference_min,
    CASE
        WHEN beat_wear_min >= 1008 AND minute_wear_min >= 1008 THEN 'both'
        WHEN beat_wear_min >= 1008 THEN 'beats'
        WHEN minute_wear_min >= 1008 THEN 'minutes'
        ELSE 'neither'
    END AS valid_by
FROM days
LEFT JOIN {daily_adherence} USING (participant_id, date)
