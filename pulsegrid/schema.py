"""Column names and column groups shared across the library's tables.

A *reading* is a raw row from a download and may be a duplicate. An *observation* is a deduplicated
reading (the first occurrence in load order), with every measure either finite or null.
"""

PARTICIPANT = "participant_id"
DATA_TYPE = "data_type"
TIME = "unix_timestamp_ms"

SERIES_KEY = (PARTICIPANT, DATA_TYPE)
READING_KEY = (PARTICIPANT, DATA_TYPE, TIME)
DAY_KEY = (PARTICIPANT, "date")
NIGHT_KEY = (PARTICIPANT, "monitoring_date")

LOAD_ORDER = ("batch_folder", "source_file", "source_line")

MEASURES = (
    "steps",
    "total_steps",
    "beats_per_minute",
    "stress_level",
    "bbi",
    "zero_crossing_count",
)

# Measures present in only some downloads. They are passed through, but no summary uses them.
OPTIONAL_MEASURES = ("spo2", "breaths_per_minute")

READING_COLUMNS = (
    *READING_KEY,
    "timezone",
    "iso_date",
    "device_type",
    *MEASURES,
    "participant_folder",
    "batch_folder",
    "source_file",
    "source_path",
    "source_line",
)

_NUMERIC_TYPES = {
    **dict.fromkeys((TIME, "source_line"), "long"),
    **dict.fromkeys((*MEASURES, *OPTIONAL_MEASURES), "double"),
}
READING_SCHEMA = ", ".join(
    f"{name} {_NUMERIC_TYPES.get(name, 'string')}"
    for name in (*READING_COLUMNS, *OPTIONAL_MEASURES)
)

UTC_COLUMNS = ("ts_utc", "date_utc", "hour_utc")
LOCAL_COLUMNS = ("ts_local", "date_local", "hour_local", "timezone_used")

# Minute-level sleep scoring columns that are attached to each observation.
LABEL_COLUMNS = (
    "monitoring_date",
    "wear_raw",
    "wear",
    "sleep_raw",
    "sleep_smooth",
    "sleep_bridge",
    "sleep_run_length",
    "sleep",
    "state",
    "period_id",
)

# Reserved names for columns that downstream jobs add to readings. Exports must not use them.
DERIVED_COLUMNS = (
    *UTC_COLUMNS,
    *LOCAL_COLUMNS,
    *LABEL_COLUMNS,
    "minute_ts",
    "n_copies",
    "slug",
    "valid_zone",
)

WEAR_MINUTES = "adherence_weartime_24hr"
WEAR_PERCENT = "adherence_weartimepc_24hr"

# The non-key columns of each daily table, in the order in which the tables are combined.
SIMPLE_TABLES = {
    "daily_steps_simple": ("steps_sum_24hr", "steps_max_total_24hr", "n_rows_step"),
    "daily_hr_simple": ("hr_mean_24hr", "hr_min_24hr", "hr_max_24hr", "n_rows_hr"),
    "daily_stress_simple": ("stress_mean_24hr", "stress_max_24hr", "n_rows_stress"),
    "daily_bbi_check": (
        "n_rows_bbi",
        "n_nonmissing_bbi",
        "mean_bbi_24hr",
        "sd_bbi_24hr",
    ),
}
DETAILED_TABLES = {
    "daily_adherence": (WEAR_MINUTES, WEAR_PERCENT),
    "daily_hrv": (
        "n_bbi",
        "n_bbi_diff",
        "hrv_sdrr_24hr",
        "hrv_rmssd_24hr",
        "hrv_rr50_24hr",
        "hrv_prr50_24hr",
    ),
    "daily_stress": (
        "n_stress",
        "stress_mean_24hr",
        "stress_min_24hr",
        "stress_max_24hr",
        "stress_sd_24hr",
        "stress_rest_24hr",
        "stress_low_24hr",
        "stress_medium_24hr",
        "stress_high_24hr",
    ),
    "daily_steps": (
        "steps_totalsteps_24hr",
        "steps_sumsteps_24hr",
        "n_rows_steps",
        "steps_minhourlysteps_24hr",
        "steps_maxhourlysteps_24hr",
        "steps_meanhourlysteps_24hr",
        "steps_sdhourlysteps_24hr",
        "steps_pcstepsover100_24hr",
        "n_hours_with_data",
    ),
    "daily_hr": ("n_hr", "hr_mean_24hr", "hr_min_24hr", "hr_max_24hr", "hr_sd_24hr"),
}

# The default daily features for cohort analyses.
MAIN_FEATURES = (
    "hr_mean_24hr",
    "hrv_rmssd_24hr",
    "steps_sumsteps_24hr",
    "stress_mean_24hr",
)
