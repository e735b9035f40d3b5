SELECT *
FROM (SELECT participant_id, count(*) AS n_days FROM {daily_all_simple} GROUP BY ALL)
FULL JOIN (
    SELECT participant_id, count(*) FILTER (adherence_weartimepc_24hr >= 70) AS n_valid_days
    FROM {daily_adherence}
    GROUP BY ALL
) USING (participant_id)
