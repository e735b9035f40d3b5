-- The minute signals together with their scoring and period.
WITH signals AS (SELECT *, 50 AS max_zc, 70 AS max_hr, 20 AS min_run FROM {minute_signals}),
scored AS (
    SELECT *, state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY participant_id ORDER BY minute_ts) AS starts_period
    FROM {sleep_scoring}
)
SELECT *, sum(starts_period::INT) OVER (
    PARTITION BY participant_id ORDER BY minute_ts
)::BIGINT AS period_id
FROM scored
