WITH RECURSIVE clipping AS (
    SELECT participant_id, date, count(*) AS n_bbi, 0 AS n_rounds, list(bbi ORDER BY ts) AS kept
    FROM {plausible_beats}
    WHERE ts IS NOT NULL
    GROUP BY participant_id, date
    UNION ALL
    SELECT participant_id, date, n_bbi, n_rounds + 1, [x FOR x IN kept IF abs(x - mean) <= reach]
    FROM (SELECT *, list_avg(kept) AS mean, 3 * list_stddev_samp(kept) AS reach FROM clipping)
    WHERE list_max(kept) - mean > reach OR mean - list_min(kept) > reach
)
SELECT participant_id, date, n_bbi, n_rounds, len(kept) AS n_kept, list_avg(kept) AS bbi_mean,
    list_stddev_samp(kept) AS sdrr,
    if(len(kept) > 1, list_distance(kept[2:], kept[:-2]) / sqrt(len(kept) - 1), NULL) AS rmssd
FROM clipping
QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY participant_id, date)
