SELECT unnest(['Rows (participant-days)', 'Participants', 'First date', 'Last date']) AS metric,
    unnest([
        count(*)::TEXT, count(DISTINCT participant_id)::TEXT, min(date)::TEXT, max(date)::TEXT
    ]) AS value
FROM {daily_all_simple}
