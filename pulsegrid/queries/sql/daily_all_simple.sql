WITH steps AS {daily_steps_simple}, hr AS {daily_hr_simple},
    stress AS {daily_stress_simple}, beats AS {daily_bbi_check},
days AS (
    SELECT participant_id, date FROM steps UNION SELECT participant_id, date FROM hr
    UNION SELECT participant_id, date FROM stress UNION SELECT participant_id, date FROM beats
)
SELECT d.*, a.* EXCLUDE (participant_id, date), b.* EXCLUDE (participant_id, date),
    c.* EXCLUDE (participant_id, date), e.* EXCLUDE (participant_id, date)
FROM days d
LEFT JOIN steps a ON a.participant_id = d.participant_id AND a.date IS NOT DISTINCT FROM d.date
LEFT JOIN hr b ON b.participant_id = d.participant_id AND b.date IS NOT DISTINCT FROM d.date
LEFT JOIN stress c ON c.participant_id = d.participant_id AND c.date IS NOT DISTINCT FROM d.date
LEFT JOIN beats e ON e.participant_id = d.participant_id AND e.date IS NOT DISTINCT FROM d.date
