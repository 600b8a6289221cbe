"""Result stores updated incrementally, one delivery at a time, by scheduled jobs or streaming micro-batches.

All stores follow the same protocol. Delivery IDs are strictly increasing. Any data needed for later corrections is
written first, partitioned by day; then only the delta to the results is computed and committed as that version of a
:class:`VersionedTable`. The commit comes last and is atomic, so an interrupted delivery can be retried with
the same input and ID, and reapplying a committed delivery is a no-op.
"""

from __future__ import annotations

import hashlib
from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailgauge.functions.clock import add_seconds, hour_start, shift_date
from trailgauge.functions.slots import DEFAULT_SLOTS, TimeSlots
from trailgauge.functions.traffic import DEFAULT_RULES, TrafficRules
from trailgauge.operators.movement import model
from trailgauge.operators.network import dwell
from trailgauge.operators.web import kpis, sessions
from trailgauge.storage import files
from trailgauge.storage.scratch import materialize, scratch_scope
from trailgauge.storage.tables import (
    column_names,
    delete_rows,
    rebalance_and_replace_partitions,
    partition_names,
    read_partitions,
)
from trailgauge.storage.versioned import VersionedTable, build_sum_aggregations


class _DeliveryHistory:
    """Rows written by each delivery, partitioned by day. Rows from uncommitted deliveries are hidden from readers.

    Each file is sorted by ``order``. Clustering similar rows improves compression on disk and in downstream shuffles.
    """

    def __init__(
        self, table: VersionedTable, path: str, schema: str, order: Sequence[str] = ()
    ):
        self.table = table
        self.path = path
        self.schema = f"{schema}, day date, delivery bigint"
        self.order = order

    def file(self, delivery_id: int, df: DataFrame) -> tuple[DataFrame, list[str]]:
        """Write a delivery's rows and return the stored copy along with the names of its day partitions."""
        rebalance_and_replace_partitions(
            df.withColumn("delivery", F.lit(delivery_id)),
            self.path,
            "day",
            "delivery",
            order=self.order,
        )
        days = files.list_folders_containing(
            self.table.spark, self.path, f"delivery={delivery_id}"
        )
        return self._read(f"{day}/delivery={delivery_id}" for day in days), days

    def committed(self, days: Iterable[str]) -> DataFrame:
        """Read the rows of committed deliveries from the given day partitions."""
        version_ranges = self.table.versions()
        if not version_ranges:
            return self._read([])
        existing_days = [
            day
            for day in sorted(set(days))
            if files.exists(self.table.spark, f"{self.path}/{day}")
        ]
        predicates = [
            F.col("delivery").between(versions[0], versions[-1])
            for versions in version_ranges
        ]
        return self._read(existing_days).filter(
            F.array_contains(F.array(*predicates), True)
        )

    def read(self) -> DataFrame:
        """Read all rows of committed deliveries."""
        day_paths = files.glob_paths(self.table.spark, f"{self.path}/day=*")
        return self.committed(path.rpartition("/")[2] for path in day_paths)

    def erase(self, predicate: Column) -> None:
        delete_rows(self.table.spark, self.path, ["day", "delivery"], predicate)

    def _read(self, partitions: Iterable[str]) -> DataFrame:
        df = read_partitions(self.table.spark, self.path, self.schema, partitions)
        return df.dropna(subset=df.columns[0])


class _IncrementalStore(ABC):
    table: VersionedTable

    def apply(self, delivery_id: int, df: DataFrame) -> None:
        """Merge a delivery into the store, unless it has already been applied."""
        if not self.table.is_applied(delivery_id):
            with scratch_scope(self.table.spark):
                self.table.commit(delivery_id, self._changes(delivery_id, df))

    def read(self, version: int | None = None) -> DataFrame:
        """Read the results as of a delivery, defaulting to the latest."""
        return self.table.read(version)

    @abstractmethod
    def _changes(self, delivery_id: int, df: DataFrame) -> DataFrame:
        """Record the delivery and return the delta to merge into the table."""


class WebFigureStore(_IncrementalStore):
    """Web KPIs per UTC day or hour, with the last delivery that contained a request for each period.

    A delivery's metrics are added to the stored totals, minus the IPs that earlier deliveries already counted for
    that period. Stored IPs are therefore only looked up, never recounted. All deliveries must have been
    parsed with the same ``rules``.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        hourly: bool = False,
        rules: TrafficRules = DEFAULT_RULES,
    ):
        hour_field = "hour_start timestamp_ntz, " if hourly else ""
        count_fields = "requests bigint, page_views bigint, bytes_served bigint"
        schema = f"day date, {hour_field}{count_fields}, unique_ips bigint, last_delivery bigint"
        merge_exprs = build_sum_aggregations(*kpis.KPI_COLUMNS) | {
            "last_delivery": "max(last_delivery)"
        }
        self.keys = ["day", "hour_start"] if hourly else ["day"]
        self.table = VersionedTable(
            spark,
            f"{base_path}/figures",
            schema,
            merge_exprs,
            settings=f"rules {rules.digest}",
        )
        self.history = _DeliveryHistory(
            self.table,
            f"{base_path}/addresses",
            f"{hour_field}ip string, {count_fields}, is_person boolean",
        )

    def _changes(self, delivery_id: int, requests: DataFrame) -> DataFrame:
        with_hour = requests.withColumn("hour_start", hour_start("ts"))
        incoming, days = self.history.file(
            delivery_id, kpis.metrics_by_ip(with_hour, self.keys)
        )
        increments = kpis.total_metrics(
            incoming, self.keys, F.max("delivery").alias("last_delivery")
        )
        existing = self.history.committed(days).filter("is_person")
        returning_ips = existing.join(
            incoming.filter("is_person"), [*self.keys, "ip"], "left_semi"
        )
        overlap_correction = returning_ips.groupBy(*self.keys).agg(
            (-F.count_distinct("ip")).alias("unique_ips")
        )
        return increments.unionByName(overlap_correction, allowMissingColumns=True)


class WebSessionStore(_IncrementalStore):
    """Visitor sessions, partitioned by end date. A late-arriving page view may extend a session or merge two.

    Only the visitors in a delivery are reprocessed, and only their changed sessions are written.
    """

    SCHEMA = "ip string, user_agent string, start_ts timestamp_ntz, end_ts timestamp_ntz, page_views bigint, day date"

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        idle_seconds: int = sessions.IDLE_SECONDS,
        rules: TrafficRules = DEFAULT_RULES,
    ):
        self.idle_seconds = idle_seconds
        path = f"{base_path}/sessions"
        settings = f"idle {idle_seconds} seconds, rules {rules.digest}"
        self.table = VersionedTable(
            spark,
            path,
            self.SCHEMA,
            build_sum_aggregations("page_views"),
            "page_views != 0",
            settings,
        )

    def _changes(self, delivery_id: int, requests: DataFrame) -> DataFrame:
        incoming = materialize(self._sessionize(sessions.page_view_spans(requests)))
        # Sessions that ended more than the idle timeout before the delivery's first page view cannot be affected.
        lookback = incoming.select(
            add_seconds("start_ts", -self.idle_seconds).cast("date").alias("day")
        )
        lookback_days = partition_names(lookback, "day")
        days = [
            day
            for day in self.table.partition_names()
            if lookback_days and day >= lookback_days[0]
        ]
        existing = self.table.read(
            only=days, matching=incoming.select(*sessions.VISITOR)
        )
        return self._sessionize(existing.unionByName(incoming)).unionByName(
            _negate_measure(existing, "page_views")
        )

    def _sessionize(self, spans: DataFrame) -> DataFrame:
        merged = sessions.sessionize(
            spans, self.idle_seconds, page_views=F.sum("page_views")
        )
        return merged.withColumn("day", F.col("end_ts").cast("date"))


class DwellStore(_IncrementalStore):
    """Dwell ``seconds`` by day. A signal affects only its own subscriber's slot, so only those slots are recomputed."""

    SCHEMA = "imsi string, day date, cgi string, slot string, seconds bigint"
    POSITION_SCHEMA = "imsi string, ts timestamp_ntz, cgi string, slot string"

    def __init__(
        self, spark: SparkSession, base_path: str, slots: TimeSlots = DEFAULT_SLOTS
    ):
        self.slots = slots
        settings = f"timepoints {slots.timepoints}"
        self.table = VersionedTable(
            spark,
            f"{base_path}/dwell",
            self.SCHEMA,
            build_sum_aggregations("seconds"),
            "seconds != 0",
            settings,
        )
        self.history = _DeliveryHistory(
            self.table,
            f"{base_path}/positions",
            self.POSITION_SCHEMA,
            order=("imsi", "ts"),
        )

    def erase(self, subscribers: Sequence[str]) -> None:
        """Delete the subscribers' data from all versions."""
        self.table.erase(F.col("imsi").isin(*subscribers))
        self.history.erase(F.col("imsi").isin(*subscribers))

    def _changes(self, delivery_id: int, signals: DataFrame) -> DataFrame:
        incoming, days = self.history.file(
            delivery_id,
            dwell.with_day_and_slot(dwell.dedupe_signals(signals), self.slots),
        )
        affected_keys = incoming.select("day", "slot", "imsi").distinct()
        existing = self.history.committed(days).join(
            affected_keys, affected_keys.columns, "left_semi"
        )
        recomputed = dwell.dwell_seconds(existing.unionByName(incoming), self.slots)
        return recomputed.unionByName(
            _negate_measure(
                self.table.read(only=days, matching=affected_keys), "seconds"
            )
        )


class MovementModelStore(_IncrementalStore):
    """The movement model. Only counts are stored, because one move changes every probability for its origin.

    A new visit can only create or split moves within twelve hours of it. The delta is therefore the transition counts
    over the new and nearby stored visits, minus the counts over those stored visits alone.
    """

    SCHEMA = "loc string, next_loc string, cnt bigint"
    VISIT_SCHEMA = "imsi string, ts timestamp_ntz, loc string, copies bigint"

    def __init__(self, spark: SparkSession, base_path: str):
        self.table = VersionedTable(
            spark,
            f"{base_path}/model",
            self.SCHEMA,
            build_sum_aggregations("cnt"),
            "cnt != 0",
        )
        self.history = _DeliveryHistory(
            self.table, f"{base_path}/visits", self.VISIT_SCHEMA, order=("imsi", "ts")
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the model with its totals and probabilities as of a delivery, defaulting to the latest."""
        return model.transition_probabilities(self.table.read(version))

    def erase(self, subscribers: Sequence[str]) -> None:
        """Subtract the subscribers' moves from the model, then delete their visits from the store.

        Earlier model versions are dropped because they would reveal the erased moves.
        """
        subscriber_filter = F.col("imsi").isin(*subscribers)
        visits = self.history.read().filter(subscriber_filter)
        if not self.table.is_waiting() and visits.isEmpty():
            self.history.erase(subscriber_filter)
            return
        task_id = f"erasure {hashlib.sha256(repr(sorted(set(subscribers))).encode()).hexdigest()[:6]}"
        with scratch_scope(self.table.spark):
            self.table.restate(
                self._count_moves(visits.withColumn("sign", F.lit(-1))), task_id
            )
        self.history.erase(subscriber_filter)
        self.table.finish()

    def _changes(self, delivery_id: int, visits: DataFrame) -> DataFrame:
        incoming, days = self.history.file(
            delivery_id,
            model.count_visits(visits).withColumn("day", F.col("ts").cast("date")),
        )
        if not self.table.versions():
            return model.transition_counts(
                model.moves_from_visit_counts(
                    incoming.select(column_names(self.VISIT_SCHEMA))
                )
            )
        # Derive moves for both timelines in one pass: sign 1 includes the new visits, sign -1 excludes them.
        existing = self._stored_near(incoming, days).withColumn(
            "sign", F.explode(F.lit([1, -1]))
        )
        return self._count_moves(
            existing.unionByName(incoming.withColumn("sign", F.lit(1)))
        )

    def _stored_near(self, incoming: DataFrame, days: list[str]) -> DataFrame:
        nearby_days = [
            f"day={shift_date(day.removeprefix('day='), offset)}"
            for day in days
            for offset in (-1, 0, 1)
        ]
        first_day, last_day = (
            add_seconds("ts", sign * model.MAX_MOVE_GAP_SECONDS).cast("date")
            for sign in (-1, 1)
        )
        affected_keys = incoming.select(
            "imsi", F.explode(F.array(first_day, last_day)).alias("day")
        ).distinct()
        return self.history.committed(nearby_days).join(
            affected_keys, ["imsi", "day"], "left_semi"
        )

    @staticmethod
    def _count_moves(signed_visits: DataFrame) -> DataFrame:
        visit_counts = signed_visits.groupBy("imsi", "sign", "ts", "loc").agg(
            F.sum("copies").alias("copies")
        )
        moves = model.moves_from_visit_counts(visit_counts, keys=("imsi", "sign"))
        return model.transition_counts(
            moves.withColumn("weight", F.col("weight") * F.col("sign"))
        )


def _negate_measure(df: DataFrame, measure: str) -> DataFrame:
    return df.withColumn(measure, -F.col(measure))
