"""Bucketing of timestamps into time-of-day slots."""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from trailgauge.functions.clock import HOUR_SECONDS, add_seconds


@dataclass(frozen=True)
class TimeSlots:
    """Time slots defined by their end hours: ``09-17-24`` means ``00-09``, ``09-17`` and ``17-24``.

    A slot includes its start and excludes its end. Hours at or after the last timepoint belong to no slot. Labels
    preserve the formatting of the timepoints, so ``9-17`` gives ``00-9`` and ``9-17``.
    """

    timepoints: str

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[0-9]{1,2}(-[0-9]{1,2})*", self.timepoints):
            raise ValueError(
                f"timepoints must be hours joined by dashes, such as 09-17-24, not {self.timepoints!r}"
            )
        if self.end_hours[-1] > 24 or any(a >= b for a, b in pairwise(self.end_hours)):
            raise ValueError(
                f"timepoints must increase and end at 24 or before, unlike {self.timepoints!r}"
            )

    @property
    def end_hours(self) -> list[int]:
        return [int(timepoint) for timepoint in self.timepoints.split("-")]

    @property
    def labels(self) -> list[str]:
        return [
            f"{start}-{end}"
            for start, end in pairwise(["00", *self.timepoints.split("-")])
        ]

    def label(self, ts_col: str) -> Column:
        """Return the label of the slot that contains the timestamp in ``ts_col``, or null."""
        return self._by_slot(ts_col, self.labels)

    def end(self, ts_col: str) -> Column:
        """Return the end of the slot that contains the timestamp in ``ts_col``; hour 24 is the next midnight."""
        midnight = F.col(ts_col).cast("date").cast("timestamp_ntz")
        return add_seconds(
            midnight,
            self._by_slot(ts_col, [hour * HOUR_SECONDS for hour in self.end_hours]),
        )

    def of_day(self, day_col: str) -> Column:
        """Return all slots for the date in ``day_col`` as an array of ``(slot, slot_start, slot_end)`` structs."""
        bounds = [
            add_seconds(F.col(day_col).cast("timestamp_ntz"), hour * HOUR_SECONDS)
            for hour in (0, *self.end_hours)
        ]
        slots = [
            F.struct(
                F.lit(label).alias("slot"),
                start.alias("slot_start"),
                end.alias("slot_end"),
            )
            for label, (start, end) in zip(self.labels, pairwise(bounds))
        ]
        return F.array(*slots)

    def _by_slot(self, ts_col: str, values: list[str] | list[int]) -> Column:
        branches = [
            f"WHEN hour(`{ts_col}`) < {end} THEN {value!r}"
            for end, value in zip(self.end_hours, values)
        ]
        return F.expr(f"CASE {' '.join(branches)} END")


DEFAULT_SLOTS = TimeSlots("09-17-24")
