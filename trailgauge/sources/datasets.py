"""Readers for a data folder: three raw line archives and the lookup tables, each stored as ``<name>.parquet``.

The folder may also contain the ``requests`` and ``signals`` tables written by the load jobs. These are read instead of
the archives only if the session opts in through ``SOURCE_CONF_KEY``, because they may contain different deliveries.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailgauge.sources.access_log import (
    LOG_COLUMNS,
    REQUEST_SCHEMA,
    parse_log,
    parse_requests,
)
from trailgauge.sources.lines import read_archive, restore_text_files
from trailgauge.sources.signals import FEEDS, SIGNAL_SCHEMA, parse_signals
from trailgauge.sources.visits import parse_visits
from trailgauge.storage.scratch import create_scratch_folder, temporary_folder
from trailgauge.storage.tables import read_loaded

# Valid values are "lines" (the default) and "loaded".
SOURCE_CONF_KEY = "spark.trailgauge.source"

CELL_SITE_SCHEMA = (
    "cgi string, loc string, district string, latitude double, longitude double"
)
AGENT_RULE_SCHEMA = "rule_id bigint, precedence int, needle string, agent_type string, agent_family string"
IP_BLOCK_SCHEMA = "block_id bigint, first_ip bigint, last_ip bigint, area string"


def read_cell_sites(spark: SparkSession, path: str) -> DataFrame:
    """Read the cell site lookup table: one row per ``cgi``, with nullable location, district and coordinates."""
    sites = spark.read.schema(CELL_SITE_SCHEMA).parquet(path)
    return sites.withColumns(
        {column: F.nanvl(column, F.lit(None)) for column in ("latitude", "longitude")}
    )


def read_agent_rules(spark: SparkSession, path: str) -> DataFrame:
    """Read the user agent classification rules."""
    return spark.read.schema(AGENT_RULE_SCHEMA).parquet(path)


@dataclass(frozen=True)
class DataFolder:
    """Catalog of the raw and parsed tables in a data folder."""

    spark: SparkSession
    path: str

    def access_lines(self) -> DataFrame:
        return read_archive(self.spark, self._table("access_lines"))

    def signal_lines(self) -> DataFrame:
        return read_archive(self.spark, self._table("signal_lines"))

    def visit_lines(self) -> DataFrame:
        return read_archive(self.spark, self._table("visit_lines"))

    def cell_sites(self) -> DataFrame:
        return read_cell_sites(self.spark, self._table("cell_sites"))

    def agent_rules(self) -> DataFrame:
        return read_agent_rules(self.spark, self._table("agent_rules"))

    def ip_blocks(self) -> DataFrame:
        return self.spark.read.schema(IP_BLOCK_SCHEMA).parquet(self._table("ip_blocks"))

    def log(self, columns: Sequence[str] = LOG_COLUMNS) -> DataFrame:
        return parse_log(self.access_lines(), columns).select(*columns)

    def requests(self) -> DataFrame:
        if self._reads_loaded_tables():
            return read_loaded(self.spark, f"{self.path}/requests", REQUEST_SCHEMA)
        return parse_requests(self.access_lines())

    def signals(self) -> DataFrame:
        if self._reads_loaded_tables():
            return read_loaded(self.spark, f"{self.path}/signals", SIGNAL_SCHEMA)
        return parse_signals(self.signal_lines())

    def visits(self) -> DataFrame:
        return parse_visits(self.visit_lines())

    def text_files(self, archive: str, folder: str | None = None) -> str:
        """Extract an archive to text files, in scratch space by default, and return the folder path."""
        lines = read_archive(self.spark, self._table(archive))
        prefixes = FEEDS if archive == "signal_lines" else ("",)
        return restore_text_files(lines, folder or self.new_output(archive), prefixes)

    @contextmanager
    def borrowed_text_files(self, archive: str) -> Iterator[str]:
        """Like :meth:`text_files`, but delete the files when the context exits."""
        with temporary_folder(self.spark, "text") as temp_folder:
            yield self.text_files(archive, f"{temp_folder}/{archive}")

    def new_output(self, name: str) -> str:
        """A path in scratch space that does not exist yet."""
        return f"{create_scratch_folder(self.spark, 'output')}/{name}"

    def _reads_loaded_tables(self) -> bool:
        source = self.spark.conf.get(SOURCE_CONF_KEY, "lines")
        if source not in ("lines", "loaded"):
            raise ValueError(
                f"{SOURCE_CONF_KEY} must be lines or loaded, not {source!r}"
            )
        return source == "loaded"

    def _table(self, name: str) -> str:
        if name in ("access_lines", "signal_lines") and self._reads_loaded_tables():
            raise ValueError(
                f"this query needs the raw {name} and cannot run on loaded tables"
            )
        return f"{self.path}/{name}.parquet"
