WITH rates AS (
    SELECT participant_id, hour_local, beats_per_minute AS y,
        2 * pi() * epoch(ts_local::TIME) / 86400 AS angle, cos(angle) AS c, sin(angle) AS s
    FROM {clean_observations}
    WHERE data_type = 'wearable-device-heart-rate' AND y BETWEEN 20 AND 250 AND ts_utc IS NOT NULL
), partialled AS (
    -- Each coefficient is the slope on the part of its term that the other does not explain.
    SELECT *, c - regr_slope(c, s) OVER own * s AS own_c, s - regr_slope(s, c) OVER own * c AS own_s
    FROM rates
    WINDOW own AS (PARTITION BY participant_id)
), fits AS (
    SELECT participant_id, regr_slope(y, own_c) AS on_c, regr_slope(y, own_s) AS on_s,
        min(y) < max(y) AS varies
    FROM partialled
    GROUP BY ALL
    HAVING count(DISTINCT hour_local) >= 12
)
SELECT participant_id, count(*) AS n_readings, avg(y - on_c * c - on_s * s) AS mesor,
    sqrt(on_c * on_c + on_s * on_s) AS amplitude,
    if(varies, (atan2(on_s, on_c) * 12 / pi() + 24) % 24, NULL) AS peak_hour,
    if(varies, 1 - var_pop(y - on_c * c - on_s * s) / var_pop(y), NULL) AS r_squared
FROM fits
JOIN rates USING (participant_id)
GROUP BY participant_id, on_c, on_s, varies
