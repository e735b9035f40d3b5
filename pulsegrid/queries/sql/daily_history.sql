-- Builds the whole daily table once per download, by prefixing each id with the download's turn.
WITH turns AS (
    SELECT *, row_number() OVER (ORDER BY downloaded_at, batch_folder) AS turn FROM downloads
), replayed AS (
    SELECT r.* REPLACE (format('{:09d}', later.turn) || participant_id AS participant_id)
    FROM {all_downloads} r
    JOIN turns own ON own.batch_folder = r.batch_folder
    JOIN turns later ON later.turn >= own.turn
    QUALIFY row_number() OVER (
        PARTITION BY later.turn, r.participant_id, data_type, unix_timestamp_ms
        ORDER BY r.batch_folder, source_file, source_line, is_new
    ) = 1
), snapshots AS (
    WITH readings AS (FROM replayed)
    SELECT participant_id[10:] AS who, participant_id[:9]::INT AS turn, date, [
        adherence_weartime_24hr, hrv_rmssd_24hr, stress_mean_24hr, steps_sumsteps_24hr, hr_mean_24hr
    ] AS tracked
    FROM {daily_all}
), compared AS (
    SELECT *, lag(turn) OVER w AS turn_before, lag(tracked) OVER w AS tracked_before
    FROM snapshots
    WINDOW w AS (PARTITION BY who, date ORDER BY turn)
), numbered AS (
    SELECT *, count(*) FILTER (
        turn_before IS DISTINCT FROM turn - 1 OR list_bool_or([
            coalesce(abs(pair[1] - pair[2]) > 1e-6, (pair[1] IS NULL) <> (pair[2] IS NULL))
            FOR pair IN list_zip(tracked, tracked_before)
        ])
    ) OVER (PARTITION BY who, date ORDER BY turn) AS version
    FROM compared
), versions AS (
    SELECT who, date, version, min(turn) AS first_turn, max(turn) AS last_turn,
        arg_min(tracked, turn) AS tracked
    FROM numbered
    GROUP BY ALL
)
SELECT who AS participant_id, date, version, opening.batch_folder,
    opening.downloaded_at AS valid_from, closing.downloaded_at AS valid_to,
    tracked[1] AS adherence_weartime_24hr, tracked[2] AS hrv_rmssd_24hr,
    tracked[3] AS stress_mean_24hr, tracked[4] AS steps_sumsteps_24hr, tracked[5] AS hr_mean_24hr
FROM versions
JOIN turns opening ON opening.turn = first_turn
LEFT JOIN turns closing ON closing.turn = last_turn + 1
