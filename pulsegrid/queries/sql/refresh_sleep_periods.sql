SELECT * FROM {period_summary from merged_observations}
