WITH enhanced AS (
    SELECT *, unnest([-1, 0, 1]) + unix_timestamp_ms // 1000 AS near_second
    FROM {observations}
    WHERE data_type = 'wearable-device-enhanced-bbi' AND bbi BETWEEN 300 AND 2000 AND ts IS NOT NULL
), matched AS (
    SELECT e.participant_id, e.date, e.ts,
        first(e.bbi - p.bbi ORDER BY abs(e.unix_timestamp_ms - p.unix_timestamp_ms), p.ts)
            FILTER (abs(e.unix_timestamp_ms - p.unix_timestamp_ms) <= 150) AS diff
    FROM enhanced e
    LEFT JOIN {plausible_beats} p
        ON p.participant_id = e.participant_id AND p.unix_timestamp_ms // 1000 = near_second
    GROUP BY ALL
)
SELECT participant_id, date, count(*) AS n_enhanced, count(diff) AS n_matched,
    avg(diff) AS mean_diff, avg(abs(diff)) AS mean_abs_diff, stddev(diff) AS sd_diff
FROM matched
GROUP BY ALL
