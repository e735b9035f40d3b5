WITH wear AS {daily_adherence}, hrv AS {daily_hrv}, stress AS {daily_stress},
    steps AS {daily_steps}, hr AS {daily_hr},
days AS (
    SELECT participant_id, date FROM wear UNION SELECT participant_id, date FROM stress
    UNION SELECT participant_id, date FROM steps UNION SELECT participant_id, date FROM hr
)
SELECT d.*, a.* EXCLUDE (participant_id, date), b.* EXCLUDE (participant_id, date),
    c.* EXCLUDE (participant_id, date), e.* EXCLUDE (participant_id, date),
    f.* EXCLUDE (participant_id, date)
FROM days d
LEFT JOIN wear a ON a.participant_id = d.participant_id AND a.date IS NOT DISTINCT FROM d.date
LEFT JOIN hrv b ON b.participant_id = d.participant_id AND b.date IS NOT DISTINCT FROM d.date
LEFT JOIN stress c ON c.participant_id = d.participant_id AND c.date IS NOT DISTINCT FROM d.date
LEFT JOIN steps e ON e.participant_id = d.participant_id AND e.date IS NOT DISTINCT FROM d.date
LEFT JOIN hr f ON f.participant_id = d.participant_id AND f.date IS NOT DISTINCT FROM d.date
