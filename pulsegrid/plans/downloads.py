"""Jobs that incrementally merge or retract a download, with the same result as a full reload.

Each job is atomic across all tables and idempotent: an interrupted job changes nothing, and
rerunning a completed job has no further effect.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, isnull, lit, struct, when

from pulsegrid.functions.sql import alias_columns
from pulsegrid.functions.time import date_of
from pulsegrid.operators.clean import (
    add_times,
    add_utc_date,
    coerce_readings,
    drop_missing,
)
from pulsegrid.operators.combine import (
    semi_join,
    day_hash_bucket,
    null_safe_join,
    split_by_day_buckets,
    split_by_time_overlap,
    union_by_name,
)
from pulsegrid.operators.dedupe import (
    EXTREMES,
    GREATEST,
    LEAST,
    LEAST_BEFORE,
    dedupe_within_downloads,
    first_copies,
)
from pulsegrid.plans.refresh import MAIN_SUMMARIES, refresh_summaries
from pulsegrid.plans.study import Study
from pulsegrid.schema import (
    LOAD_ORDER,
    LOCAL_COLUMNS,
    MEASURES,
    PARTICIPANT,
    READING_COLUMNS,
    READING_KEY,
    TIME,
)
from pulsegrid.session import run_concurrently, materialize, tuned_for_readings

# Temporary columns. Stored download columns never start with an underscore, so they cannot collide.
_IS_NEW, _OUTCOME = "_is_new", "_outcome"


def apply_download(
    study: Study, download: DataFrame, summaries: Collection[str] = MAIN_SUMMARIES
) -> None:
    """Run the weekly job: call `merge_download`, then release its intermediate tables."""
    with study.update():
        merge_download(study, download, summaries)


def merge_download(
    study: Study, download: DataFrame, summaries: Collection[str] = ()
) -> DataFrame:
    """Run `merge_readings` on a stacked table with any schema, and record its source files."""
    with study.manifest.atomic():
        column_mapping = study.name_columns(
            download.drop(*READING_COLUMNS).columns, READING_COLUMNS
        )
        renamed = download.toDF(
            *(column_mapping.get(name, name) for name in download.columns)
        )
        files = download.select(
            PARTICIPANT, "source_path", lit(False).alias("is_skipped")
        )
        outcomes, _ = run_concurrently(
            study.spark,
            lambda: merge_readings(study, coerce_readings(renamed), summaries),
            lambda: study.table("source_files").add_missing(files.distinct()),
        )
        return outcomes


def merge_readings(
    study: Study, readings: DataFrame, summaries: Collection[str] = ()
) -> DataFrame:
    """Upsert the `Study.admitted` readings, and return the ``outcome`` for each of their keys.

    The outcome is 'inserted' for a new key, 'replaced' if the incoming row precedes the stored row
    in load order (being newer is not enough), and 'kept' otherwise. Only upserted and superseded
    rows are written. Stored rows are shuffled only where incoming rows overlap them.

    All existing summaries are refreshed, and those named in ``summaries`` are created if missing.
    """
    observations = study.observations
    readings = study.admitted(readings)
    candidates = drop_missing(readings, "batch_folder").withColumn(_IS_NEW, lit(1))
    if study.with_times:
        candidates = add_utc_date(candidates)
    if observations.exists():
        endpoints = explode(array(F.min(TIME), F.max(TIME))).alias(TIME)
        bounds = readings.groupBy(PARTICIPANT, date_of(TIME).alias("date")).agg(
            endpoints
        )
        bounds = materialize(bounds, "arrival-days")
        overlapping, _ = split_by_time_overlap(
            observations.read(observations.partitions_of(bounds)), bounds
        )
        candidates = union_by_name(
            [overlapping.withColumn(_IS_NEW, lit(0)), candidates]
        )
    if study.with_times:
        # These columns are cheaper to recompute afterwards than to shuffle.
        candidates = candidates.drop("ts_utc", "hour_utc", *LOCAL_COLUMNS)
    resolved = materialize(
        _resolve_upsert_outcomes(candidates, observations.partition),
        "copies",
        compact=True,
    )
    outcome = col(_OUTCOME)
    if study.with_times:
        resolved = add_times(resolved)
    upserts = resolved.where(outcome != "kept").drop(_OUTCOME)
    superseded = resolved.where(outcome.isNull()).drop(_OUTCOME)
    overlay_partitions = observations.partitions_of(
        resolved.where(outcome == "replaced")
    )
    outcomes = resolved.where(outcome.isNotNull()).select(
        *READING_KEY, outcome.alias("outcome")
    )
    with study.manifest.atomic():
        run_concurrently(
            study.spark,
            lambda: observations.append(upserts, overlay_partitions, laid_out=True),
            lambda: study.table("spare_copies").add_missing(superseded, laid_out=True),
        )
        refresh_summaries(study, outcomes, summaries)
    return outcomes


def _resolve_upsert_outcomes(candidates: DataFrame, partition: Column) -> DataFrame:
    """Keep each download's first row per incoming key, and set the outcome on the first overall.

    The stored row takes precedence on an exact tie. Rows are laid out by the store's ``partition``.
    """
    first_row_outcome = (
        when(col(_IS_NEW) == 0, "kept")
        .when(col(LEAST) == 1, "inserted")
        .otherwise("replaced")
    )
    return (
        dedupe_within_downloads(
            candidates, [*LOAD_ORDER, _IS_NEW], mark=_IS_NEW, partition=partition
        )
        .where(col(GREATEST) == 1)
        .withColumn(_OUTCOME, when(isnull(LEAST_BEFORE), first_row_outcome))
        .drop(_IS_NEW, *EXTREMES)
    )


def retract_download(study: Study, batch_folder: str) -> DataFrame:
    """Remove a bad download from the observations and all summaries, and block it from reloading.

    Rows it superseded are restored, unless their own download was already retracted. Returns the
    keys of the removed observations, each with the ``outcome`` 'restored' or 'deleted'.
    """
    observations = study.observations
    superseded = study.table("spare_copies")
    is_retracted = col("batch_folder") == batch_folder
    with tuned_for_readings(study.spark), study.manifest.atomic():
        retracted_keys = observations.read().where(is_retracted).select(*READING_KEY)
        retracted_keys = materialize(retracted_keys, "retracted", compact=True)
        candidates, _ = split_by_time_overlap(
            superseded.read(superseded.partitions_of(retracted_keys)).where(
                ~is_retracted
            ),
            retracted_keys,
        )
        restored = materialize(
            first_copies(semi_join(candidates, retracted_keys)),
            "restored",
            compact=True,
        )
        to_delete = union_by_name([superseded.read().where(is_retracted), restored])
        to_delete = to_delete.select(*READING_KEY, "batch_folder")
        run_concurrently(
            study.spark,
            lambda: observations.delete_where(is_retracted),
            lambda: superseded.delete(to_delete, superseded.partitions_of(to_delete)),
        )
        observations.append(restored)
        restored_keys = restored.select(*READING_KEY, lit("restored").alias("outcome"))
        outcomes = null_safe_join(
            retracted_keys, restored_keys, READING_KEY, "left"
        ).fillna({"outcome": "deleted"})
        outcomes = materialize(outcomes, "outcomes", compact=True)
        refresh_summaries(study, outcomes)
        study.refuse_download(batch_folder)
    return outcomes


def preview_retraction(study: Study) -> DataFrame:
    """Report a dry run of `retract_download` for each download that has current observations.

    Of its ``n_held`` observations across ``n_participants``, ``n_deleted`` would be deleted and
    ``n_restored`` replaced by another download's row, ``n_altered`` of them with different measures.
    """
    measures = struct(*MEASURES)
    superseded = study.read("spare_copies")
    replacements = first_copies(superseded).select(*READING_KEY, measures.alias("heir"))
    current = study.observations.read().select(
        *READING_KEY, "batch_folder", measures.alias("own")
    )
    counts = alias_columns(
        n_held="count(*)",
        n_deleted="count_if(heir IS NULL)",
        n_restored="count(heir)",
        n_altered="count_if(heir != own)",
        n_participants=f"count(DISTINCT {PARTICIPANT})",
    )
    candidates, unmatched = split_by_day_buckets(
        current, superseded.select(day_hash_bucket())
    )
    joined = union_by_name(
        [null_safe_join(candidates, replacements, READING_KEY, "left"), unmatched]
    )
    return joined.groupBy("batch_folder").agg(*counts)
