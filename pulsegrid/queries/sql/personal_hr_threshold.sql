WITH RECURSIVE rates AS (SELECT participant_id, hr FROM {minute_signals} WHERE hr IS NOT NULL),
splits AS (
    SELECT participant_id, count(*) AS n_minutes, greatest(avg(hr), min(hr)) AS threshold,
        NULL::DOUBLE AS low_mean, NULL::DOUBLE AS high_mean, 0::BIGINT AS n_low, false AS settled
    FROM rates
    GROUP BY participant_id
    UNION ALL
    SELECT participant_id, n_minutes, coalesce((low + high) / 2, threshold), low, high, n, n = n_low
    FROM (
        SELECT participant_id, n_minutes, n_low, threshold,
            avg(hr) FILTER (hr <= threshold) AS low, avg(hr) FILTER (hr > threshold) AS high,
            count(*) FILTER (hr <= threshold) AS n
        FROM splits
        JOIN rates USING (participant_id)
        WHERE NOT settled
        GROUP BY ALL
    )
)
SELECT * EXCLUDE (settled) FROM splits WHERE settled
