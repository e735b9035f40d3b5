WITH counted AS (SELECT DISTINCT participant_id, data_type, unix_timestamp_ms FROM readings)
SELECT 'overview' AS section, unnest(['Rows', 'Columns', 'Participants', 'Data types']) AS item,
    unnest([
        count(*), (SELECT count(*) FROM (DESCRIBE readings)),
        count(DISTINCT participant_id), count(DISTINCT data_type)
    ]) AS value,
    unnest(range(1, 5)) AS sort_order
FROM counted
UNION ALL
SELECT 'rows_per_participant', participant_id, count(*),
    row_number() OVER (ORDER BY count(*) DESC, participant_id)
FROM counted
GROUP BY participant_id
UNION ALL
SELECT 'participants_per_type', data_type, count(DISTINCT participant_id),
    row_number() OVER (ORDER BY count(DISTINCT participant_id) DESC, data_type)
FROM counted
GROUP BY data_type
