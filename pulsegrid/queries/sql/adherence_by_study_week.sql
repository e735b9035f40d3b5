WITH calendar AS {wear_calendar}
SELECT study_day // 7 + 1 AS study_week, count(DISTINCT participant_id) AS n_participants,
    100 * n_participants / (SELECT count(*) FROM calendar WHERE study_day = 0) AS retention_pct,
    count(*) AS n_days, count(*) FILTER (pct >= 70) AS n_valid_days, avg(pct) AS mean_wear_pct
FROM calendar
GROUP BY study_week
