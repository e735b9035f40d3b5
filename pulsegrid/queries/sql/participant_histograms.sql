WITH samples AS (
    SELECT metric AS variable, value, 30 AS bins FROM {participant_medians}
    UNION ALL
    SELECT unnest(['n_days', 'n_valid_days']), unnest([n_days, n_valid_days]), 30
    FROM {participant_days}
)
SELECT * FROM {histogram}
