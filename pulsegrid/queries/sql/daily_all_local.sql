SELECT * FROM {daily_all from local_observations}
