-- The wear percentage on every date from each participant's first beat day to their last.
WITH wear AS (SELECT * FROM {daily_adherence} WHERE date IS NOT NULL),
calendar AS (
    SELECT participant_id, min(date) AS first_date,
        unnest(generate_series(max(date) - min(date)))::INT AS study_day
    FROM wear
    GROUP BY participant_id
)
SELECT participant_id, date, study_day, coalesce(adherence_weartimepc_24hr, 0) AS pct
FROM (SELECT *, first_date + study_day AS date FROM calendar)
LEFT JOIN wear USING (participant_id, date)
