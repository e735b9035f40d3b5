-- What the two report pages show, without its markup.
WITH loading AS (
    SELECT 'loading' AS report, section AS item,
        list_position(
            ['overview', 'rows_per_participant', 'participants_per_type'], section
        ) AS place,
        if(section = 'overview', 'table', 'bars') AS kind, count(*) AS n_entries,
        sum(value) FILTER (section <> 'overview') AS total
    FROM {load_report}
    GROUP BY section
), histograms AS (
    SELECT 'daily', variable,
        list_position([
            'n_days', 'steps_sum_24hr', 'median_steps', 'hr_mean_24hr', 'median_hr',
            'stress_mean_24hr', 'median_stress', 'n_nonmissing_bbi', 'median_bbi_rows',
            'adherence_weartimepc_24hr', 'n_valid_days'
        ], variable),
        'histogram', count(*), sum(n)
    FROM (FROM {daily_histograms} UNION ALL FROM {participant_histograms})
    GROUP BY variable
), items AS (
    FROM loading
    UNION ALL FROM histograms
    UNION ALL SELECT 'daily', 'overview', 0, 'table', count(*), NULL FROM {daily_report}
    UNION ALL SELECT 'daily', 'missingness', 99, 'table', count(*), NULL FROM {missingness}
)
SELECT report, item, (row_number() OVER (PARTITION BY report ORDER BY place))::INT AS position,
    kind, n_entries, total::BIGINT AS total
FROM items
