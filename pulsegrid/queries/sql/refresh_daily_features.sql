SELECT * FROM {daily_all from merged_observations}
