WITH hours AS (
    SELECT *, avg(hourly_steps) OVER (PARTITION BY participant_id, hour(hour_start)) AS level,
        hourly_steps - max(hourly_steps) OVER (
            PARTITION BY participant_id ORDER BY hour_start
            RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING
        ) AS change
    FROM {hourly_steps}
    WHERE hour_start IS NOT NULL
), variability AS (
    SELECT participant_id, count(*) AS n_hours,
        if(min(hourly_steps) < max(hourly_steps), var_pop(hourly_steps), NULL) AS variance,
        var_pop(level) / variance AS interdaily_stability,
        avg(change * change) / variance AS intradaily_variability
    FROM hours
    GROUP BY participant_id
), profiles AS (
    SELECT participant_id, list(level ORDER BY hour) AS levels
    FROM (SELECT DISTINCT participant_id, hour(hour_start) AS hour, level FROM hours)
    GROUP BY ALL
    HAVING count(*) = 24
)
SELECT participant_id, n_hours, interdaily_stability, intradaily_variability,
    list_max([list_avg((levels || levels)[h:h + 9]) FOR h IN range(1, 25)]) AS m10,
    list_min([list_avg((levels || levels)[h:h + 4]) FOR h IN range(1, 25)]) AS l5,
    (m10 - l5) / nullif(m10 + l5, 0) AS relative_amplitude
FROM variability
LEFT JOIN profiles USING (participant_id)
