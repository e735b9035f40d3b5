"""Run the daily pipeline as a sequence of stages that can resume after an interruption."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from pulsegrid.errors import InvalidInputError
from pulsegrid.operators.clean import clean_observations
from pulsegrid.operators.combine import union_by_name
from pulsegrid.operators.daily import combine_daily, daily_simple
from pulsegrid.operators.quality import require_sensor, require_valid_readings
from pulsegrid.plans.daily import DETAILED_OPERATORS
from pulsegrid.schema import PARTICIPANT
from pulsegrid.sensors import SENSORS, Sensors
from pulsegrid.sources.storage import Journal, Location
from pulsegrid.sources.tables import read_table, write_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Stage:
    """A pipeline step that builds a table from the stored outputs of the stages in ``inputs``."""

    name: str
    build: Callable[..., DataFrame]
    inputs: Sequence[str] = ()


def build_daily_stages(readings: DataFrame, sensors: Sensors = SENSORS) -> list[Stage]:
    """Build the stages from raw readings to ``daily_all``. Detailed stages require their sensor."""
    clean_stage = "clean_observations"

    def build_detailed_stage(name: str) -> Stage:
        summarise, role = DETAILED_OPERATORS[name]
        sensor = getattr(sensors, role)
        return Stage(
            name,
            lambda df: summarise(require_sensor(df, sensor), sensor=sensor),
            [clean_stage],
        )

    return [
        Stage(
            clean_stage, lambda: clean_observations(require_valid_readings(readings))
        ),
        Stage(
            "daily_all_simple",
            lambda df: daily_simple(df, sensors=sensors),
            [clean_stage],
        ),
        *map(build_detailed_stage, DETAILED_OPERATORS),
        Stage(
            "daily_all", lambda *tables: combine_daily(tables), list(DETAILED_OPERATORS)
        ),
    ]


class StagedRun:
    """A resumable pipeline run over a single input, with completed stages tracked in a journal.

    A table is committed only once the journal records it. Partial output from an interrupted stage
    is never read and is overwritten on retry. New input requires a new folder.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._journal = Journal(Location(spark, folder) / "journal")
        self._entries = self._journal.last_number()
        self._progress = (
            self._journal.read(self._entries)
            if self._entries
            else {"attempt": 0, "finished": {}}
        )
        self._tables: dict[str, DataFrame] = {}

    def attempt(self, stages: Sequence[Stage]) -> None:
        """Run the pending stages in order, stopping at the first failure."""
        finished = self._progress["finished"]
        pending = [stage for stage in stages if stage.name not in finished]
        if not pending:
            return
        attempt = self._progress["attempt"] + 1
        self._record(attempt, finished)
        for stage in pending:
            log.info("Attempt %d runs stage %s", attempt, stage.name)
            df = stage.build(*map(self.read, stage.inputs))
            self._tables[stage.name] = write_table(df, self._folder, stage.name)
            finished = finished | {stage.name: attempt}
            self._record(attempt, finished)

    def read(self, name: str) -> DataFrame:
        """Read the output table of a finished stage."""
        if name not in self._progress["finished"]:
            raise InvalidInputError(f"The stage {name} has not finished")
        if name not in self._tables:
            self._tables[name] = read_table(self._spark, self._folder, name)
        return self._tables[name]

    def report(self) -> DataFrame:
        """Return the attempt number, row count and participant count of each finished stage."""
        return union_by_name(
            self.read(name).agg(
                lit(name).alias("stage"),
                lit(stage_order).alias("stage_order"),
                lit(attempt).alias("finished_in"),
                count("*").alias("n_rows"),
                count_distinct(PARTICIPANT).alias("n_participants"),
            )
            for stage_order, (name, attempt) in enumerate(
                self._progress["finished"].items(), start=1
            )
        )

    def _record(self, attempt: int, finished: dict[str, int]) -> None:
        progress = {"attempt": attempt, "finished": finished}
        self._journal.write(self._entries + 1, progress)
        self._entries, self._progress = self._entries + 1, progress
