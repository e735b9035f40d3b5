WITH days AS (SELECT participant_id, date FROM {daily_all}),
neighbours AS (
    SELECT participant_id, a.date, min(b.date) AS following
    FROM days a
    JOIN days b USING (participant_id)
    WHERE b.date > a.date
    GROUP BY ALL
)
SELECT participant_id, date + 1 AS first_date, following - 1 AS last_date,
    following - date - 1 AS n_days, n_days <= 28 AS is_filled
FROM neighbours
WHERE n_days > 0
