WITH signals AS (
    SELECT *, unnest([50, 25, 75, 50, 50, 50]) AS max_zc,
        unnest([70, 70, 70, 60, 80, 70]) AS max_hr, unnest([20, 20, 20, 20, 20, 10]) AS min_run
    FROM {minute_signals}
), scored AS (
    SELECT *, lag(state, 1, '') OVER (
        PARTITION BY participant_id, max_zc, max_hr, min_run ORDER BY minute_ts
    ) AS previous
    FROM {sleep_scoring}
)
SELECT participant_id, max_zc, max_hr, min_run,
    count(*) FILTER (state = 'sleep') AS sleep_minutes,
    count(*) FILTER (state = 'sleep' AND previous <> 'sleep') AS n_sleep_periods,
    count(DISTINCT monitoring_date) FILTER (state = 'sleep') AS n_nights
FROM scored
GROUP BY ALL
