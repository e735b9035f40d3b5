-- The observations with the date and hour of their own wall clock.
SELECT *, ts_utc AS ts, date_local AS date, hour_local AS hour FROM {clean_observations}
