"""Audit taps: count the rows passing a point of a plan while it runs.

``tap`` attaches a named ``Observation`` to a DataFrame; the count is filled
in by whatever action executes the plan (for example the write of the
job's result), so auditing costs no extra pass over the data.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


class Taps:
    """Named row counts collected from one run of a plan."""

    def __init__(self):
        self._observations: dict[str, Observation] = {}
        self._stages: dict[str, DataFrame] = {}

    def tap(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` with its row count recorded under ``name`` when the plan runs."""
        obs = Observation(name)
        self._observations[name] = obs
        self._stages[name] = df
        return df.observe(obs, F.count(F.lit(1)).alias("n"))

    def counts(self) -> dict[str, int]:
        """Counts of all taps, in the order they were attached (after the action).

        A stage that the planner took out of the run, as it does with all that
        leads to an empty join, has counted nothing and is counted on its own.
        """
        return {name: self._count(name) for name in self._observations}

    def _count(self, name: str) -> int:
        try:
            found = self._observations[name].get
        except Py4JJavaError:  # there is no row of metrics
            found = {}
        return int(found["n"]) if "n" in found else self._stages[name].count()
