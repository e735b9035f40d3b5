"""Consistency checks across a study's tables, and repair of its summaries.

Incremental updates recompute only the rows a download affects, so a bad row persists until another
download affects it. Such rows come from restored backups or loads with the wrong sensor prefix.
The audit needs no exports: it compares summaries with ones recomputed from stored observations.
"""

from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct, to_json
from pyspark.sql.types import DataType, DoubleType, StructType

from pulsegrid.errors import InvalidInputError
from pulsegrid.operators.combine import (
    semi_join,
    null_safe_join,
    anti_join,
    split_by_time_overlap,
    union_by_name,
)
from pulsegrid.operators.dedupe import find_duplicate_reading_keys
from pulsegrid.plans.refresh import build_derived_tables
from pulsegrid.plans.study import Study
from pulsegrid.plans.withdrawal import RECORDS
from pulsegrid.schema import PARTICIPANT, READING_KEY, TIME
from pulsegrid.session import run_concurrently, materialize

# Relative tolerance for comparing doubles, since floating-point sums depend on summation order.
TOLERANCE = 1e-9


def find_violations(study: Study) -> DataFrame:
    """Return one row per violation: ``table_name``, ``fault``, participant and ``key`` as JSON.

    In any table, a key can be 'repeated' or belong to a 'retracted' download or a 'withdrawn'
    participant. A superseded row is 'orphaned' if no observation matches it, and 'passed over' if its
    download is no later than the observation's. A summary row can be 'missing', 'surplus' or 'stale'.
    """
    if not study.observations.exists():
        raise InvalidInputError(
            f"There are no observations in {study.manifest.folder.uri}"
        )
    expected = build_derived_tables(study, study.observations.read())
    return union_by_name(
        violations.select(
            lit(name).alias("table_name"),
            "fault",
            PARTICIPANT,
            to_json(struct(*study.table(name).key)).alias("key"),
        )
        for name in study.table_names()
        for violations in _find_table_violations(study, name, expected.get(name))
    )


def count_violations(study: Study, violations: DataFrame) -> DataFrame:
    """Count each table's rows (``n_rows``) and its `find_violations` results (``n_faults``)."""
    row_counts = union_by_name(
        study.read(name).select(
            lit(name).alias("table_name"), count("*").alias("n_rows")
        )
        for name in study.table_names()
    )
    violation_counts = violations.groupBy("table_name").agg(
        count("*").alias("n_faults")
    )
    return row_counts.join(violation_counts, "table_name", "left").fillna(
        {"n_faults": 0}
    )


def repair_summaries(study: Study, violations: DataFrame) -> None:
    """Recompute all summaries for participants with ``violations`` in any summary table.

    Only their buckets are read and rewritten, atomically. Violations in the observations and
    superseded rows remain, since fixing those requires the source exports.
    """
    with study.update():
        summary_violations = violations.where(
            col("table_name").isin(study.derived_table_names())
        )
        ids = materialize(summary_violations.select(PARTICIPANT).distinct(), "faulty")
        observations = semi_join(
            study.observations.read(study.observations.buckets_of(ids)), ids
        )

        def replace_rows(name: str, df: DataFrame) -> None:
            table = study.table(name)
            buckets = table.buckets_of(ids)
            table.rewrite(
                union_by_name([anti_join(table.read(buckets), ids), df]), buckets
            )

        if not ids.isEmpty():
            tables = build_derived_tables(study, observations).items()
            run_concurrently(
                study.spark, *(partial(replace_rows, name, df) for name, df in tables)
            )


def _find_table_violations(
    study: Study, name: str, expected: DataFrame | None
) -> Iterator[DataFrame]:
    """Yield the keys that fail each check on one table, with the violation type in ``fault``."""
    df, key = study.read(name), study.table(name).key

    def label_violations(invalid: DataFrame, violation_type: str) -> DataFrame:
        return invalid.select(*key, lit(violation_type).alias("fault"))

    if TIME in key:
        yield label_violations(find_duplicate_reading_keys(df, key), "repeated")
    else:
        yield label_violations(df.groupBy(*key).count().where("count > 1"), "repeated")
    if "batch_folder" in df.columns and (retracted := study.retracted_downloads):
        yield label_violations(
            df.where(col("batch_folder").isin(retracted)), "retracted"
        )
    if (
        name not in RECORDS
        and (withdrawn := study.table("withdrawn_participants")).exists()
    ):
        yield label_violations(
            semi_join(df, withdrawn.read().select(PARTICIPANT)), "withdrawn"
        )
    if name == "spare_copies":
        yield _find_invalid_superseded_rows(df.select(*key), study.observations.read())
    if expected is not None:
        yield _diff_tables(df, expected, key)


def _find_invalid_superseded_rows(
    superseded: DataFrame, observations: DataFrame
) -> DataFrame:
    overlapping, _ = split_by_time_overlap(observations, superseded)
    current = overlapping.select(*READING_KEY, col("batch_folder").alias("holder"))
    return (
        null_safe_join(superseded, current, READING_KEY, "left")
        .where("holder IS NULL OR batch_folder <= holder")
        .withColumn("fault", expr("if(holder IS NULL, 'orphaned', 'passed over')"))
    )


def _diff_tables(
    stored: DataFrame, expected: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Diff stored and expected rows by key in one aggregation, which treats null keys as equal."""
    values = struct(*stored.drop(*key).columns)
    sides = {"found": stored, "wanted": expected}
    paired = (
        union_by_name(df.select(*key, values.alias(side)) for side, df in sides.items())
        .groupBy(*key)
        .agg(*(F.max(side).alias(side) for side in sides))
    )
    violation_sql = f"""CASE
        WHEN found IS NULL THEN 'missing'
        WHEN wanted IS NULL THEN 'surplus'
        WHEN NOT ({_field_match_sql("", paired.schema["found"].dataType)}) THEN 'stale'
    END"""
    return paired.withColumn("fault", expr(violation_sql)).where("fault IS NOT NULL")


def _field_match_sql(path: str, data_type: DataType) -> str:
    """Build a null-safe SQL predicate testing that ``found`` and ``wanted`` match at ``path``."""
    if isinstance(data_type, StructType):
        return " AND ".join(
            _field_match_sql(f"{path}.{field.name}", field.dataType)
            for field in data_type
        )
    actual, expected = f"found{path}", f"wanted{path}"
    if isinstance(data_type, DoubleType):
        is_close = f"abs({actual} - {expected}) <= {TOLERANCE} * (1 + abs({expected}))"
        return f"coalesce({is_close}, {actual} <=> {expected})"
    return f"{actual} <=> {expected}"
