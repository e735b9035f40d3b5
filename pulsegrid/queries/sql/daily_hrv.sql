WITH diffs AS (
    SELECT *, bbi - lag(bbi) OVER (PARTITION BY participant_id, date ORDER BY ts) AS diff
    FROM {plausible_beats}
)
SELECT participant_id, date, count(*) AS n_bbi, count(diff) AS n_bbi_diff,
    stddev(bbi) AS hrv_sdrr_24hr, sqrt(avg(diff * diff)) AS hrv_rmssd_24hr,
    count(*) FILTER (abs(diff) > 50) AS hrv_rr50_24hr,
    hrv_rr50_24hr / nullif(n_bbi_diff, 0) AS hrv_prr50_24hr
FROM diffs
GROUP BY participant_id, date
