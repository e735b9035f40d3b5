SELECT * EXCLUDE (is_new) FROM {all_downloads}
