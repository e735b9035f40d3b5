-- Scores a table named signals: minute signals with the thresholds max_zc, max_hr and min_run.
WITH candidates AS (
    SELECT *,
        dense_rank() OVER (
            ORDER BY participant_id, monitoring_date, max_zc, max_hr, min_run
        ) AS night,
        coalesce(wear AND in_night AND zc <= max_zc AND coalesce(hr <= max_hr, true), false)
            AS sleep_raw
    FROM signals
), smoothed AS (
    SELECT *, 5 * sum(sleep_raw::INT) OVER w >= 3 * count(*) OVER w AS sleep_smooth
    FROM candidates
    WINDOW w AS (PARTITION BY night ORDER BY minute_ts ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)
), counted AS (
    SELECT *, sum(sleep_smooth::INT) OVER (PARTITION BY night ORDER BY minute_ts) AS n_so_far,
        sum(sleep_smooth::INT) OVER (PARTITION BY night) AS n_in_all
    FROM smoothed
), bridged AS (
    SELECT *, sleep_smooth OR (
        n_so_far > 0 AND n_so_far < n_in_all
        AND count(*) OVER (PARTITION BY night, n_so_far, sleep_smooth) <= 10
    ) AS sleep_bridge
    FROM counted
), changes AS (
    SELECT *, sleep_bridge IS DISTINCT FROM
        lag(sleep_bridge) OVER (PARTITION BY night ORDER BY minute_ts) AS starts_run
    FROM bridged
), runs AS (
    SELECT *, sum(starts_run::INT) OVER (PARTITION BY night ORDER BY minute_ts)::BIGINT AS sleep_run
    FROM changes
), lengths AS (
    SELECT *, if(sleep_bridge, count(*) OVER (PARTITION BY night, sleep_run), 0) AS sleep_run_length
    FROM runs
)
SELECT *, sleep_run_length >= min_run AS sleep,
    CASE WHEN NOT wear THEN 'nonwear' WHEN sleep THEN 'sleep' ELSE 'wake' END AS state
FROM lengths
