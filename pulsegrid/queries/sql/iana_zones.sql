-- DuckDB's zone names without the aliases that IANA does not have.
SELECT name AS zone
FROM pg_timezone_names()
WHERE name NOT LIKE 'SystemV/%'
    AND name NOT IN ('Factory', 'Canada/East-Saskatchewan', 'US/Pacific-New')
    AND (length(name) <> 3 OR name IN (
        'CET', 'EET', 'EST', 'GMT', 'HST', 'MET', 'MST', 'PRC', 'ROC', 'ROK', 'UCT', 'UTC', 'WET'
    ))
