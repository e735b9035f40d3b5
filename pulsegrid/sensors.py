"""Definitions of the sensors used in summaries, with their plausible value ranges."""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql.functions import expr

from pulsegrid.functions.sql import literal
from pulsegrid.schema import DATA_TYPE

DEFAULT_PREFIX = "wearable-"


@dataclass(frozen=True)
class Sensor:
    """A data type, its main measure, and that measure's plausible range (inclusive)."""

    data_type: str
    measure: str
    low: float = -math.inf
    high: float = math.inf

    def recorded(self) -> Column:
        """Return whether the row comes from this sensor."""
        return expr(f"{DATA_TYPE} = {literal(self.data_type)}")

    def value(self) -> Column:
        """Return the row's measure if it comes from this sensor, otherwise null."""
        return expr(
            f"if({DATA_TYPE} = {literal(self.data_type)}, {self.measure}, NULL)"
        )

    def plausible(self) -> Column:
        """Return whether the row's measure is in the plausible range, or null if it is missing."""
        return expr(
            f"{self.measure} BETWEEN {literal(self.low)} AND {literal(self.high)}"
        )


STEPS = Sensor("wearable-device-step", "steps")
HEART_RATE = Sensor("wearable-device-heart-rate", "beats_per_minute", 20, 250)
STRESS = Sensor("wearable-device-stress", "stress_level", 1, 100)
BEATS = Sensor("wearable-device-bbi", "bbi", 300, 2000)
ENHANCED_BEATS = Sensor("wearable-device-enhanced-bbi", "bbi", 300, 2000)


@dataclass(frozen=True)
class Sensors:
    """A study's sensor configuration, for operators and jobs that use multiple sensors."""

    steps: Sensor = STEPS
    heart_rate: Sensor = HEART_RATE
    stress: Sensor = STRESS
    beats: Sensor = BEATS
    enhanced_beats: Sensor = ENHANCED_BEATS

    def __iter__(self) -> Iterator[Sensor]:
        return iter(vars(self).values())

    @classmethod
    def with_prefix(cls, prefix: str) -> "Sensors":
        """Return the default sensors for a study whose sensor folders use a custom prefix."""
        renamed = {
            field_name: replace(
                sensor, data_type=prefix + sensor.data_type.removeprefix(DEFAULT_PREFIX)
            )
            for field_name, sensor in vars(cls()).items()
        }
        return cls(**renamed)


SENSORS = Sensors()
