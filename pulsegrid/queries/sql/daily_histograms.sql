WITH samples AS (
    SELECT variable, value, 40 AS bins FROM {reported_values}
    UNION ALL
    SELECT 'adherence_weartimepc_24hr', adherence_weartimepc_24hr, 40 FROM {daily_adherence}
)
SELECT * FROM {histogram}
