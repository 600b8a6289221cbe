"""Queries on the signalling records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailgauge.functions.slots import TimeSlots
from trailgauge.jobs import network as jobs
from trailgauge.jobs.stores import DwellStore
from trailgauge.operators.network import (
    cells,
    dwell,
    identities,
    quality,
    subscribers,
    trajectories,
)
from trailgauge.plans import defaults
from trailgauge.sources.datasets import DataFolder
from trailgauge.sources.lines import split_by_arrival
from trailgauge.sources.signals import (
    RECORD_COLUMNS,
    SIGNAL_SCHEMA,
    parse_records,
    parse_signals,
    read_records,
)
from trailgauge.storage.reports import write_dwell
from trailgauge.storage.scratch import materialize
from trailgauge.storage.tables import read_loaded

_INTERVAL_COLUMNS = ("imsi", "ts", "day", "slot", "cgi", "gap_seconds")


def _positions(data: DataFolder) -> DataFrame:
    return dwell.dedupe_signals(data.signals())


def _compute_dwell_intervals(data: DataFolder) -> DataFrame:
    return dwell.dwell_intervals(_positions(data)).select(*_INTERVAL_COLUMNS)


def _compute_dwell_seconds(data: DataFolder) -> DataFrame:
    return dwell.dwell_seconds(_positions(data))


def dwell_time(
    spark: SparkSession,
    data_dir: str,
    date: str = defaults.DWELL_DATE,
    timepoints: str = defaults.TIMEPOINTS,
) -> DataFrame:
    """Run the dwell job on the POS and NET files for ``date`` and return its output rows."""
    data = DataFolder(spark, data_dir)
    with data.borrowed_text_files("signal_lines") as input_dir:
        return jobs.run_dwell_time(
            spark, input_dir, data.new_output("dwell"), date, TimeSlots(timepoints)
        ).rows


def dwell_text_sink(
    spark: SparkSession, data_dir: str, date: str = defaults.DWELL_DATE
) -> DataFrame:
    """Write the dwell report for ``date`` and return its raw text lines."""
    data = DataFolder(spark, data_dir)
    output_dir = data.new_output("dwell")
    write_dwell(
        dwell.dwell_time(
            quality.validate_lines(data.signal_lines(), date).filter("reason IS NULL")
        ),
        output_dir,
    )
    return spark.read.text(output_dir).toDF("line")


def signal_reject_counts(
    spark: SparkSession,
    data_dir: str,
    date: str = defaults.DWELL_DATE,
    timepoints: str = defaults.TIMEPOINTS,
) -> DataFrame:
    """Count the lines that the dwell job rejects for ``date``, by reason."""
    lines = DataFolder(spark, data_dir).signal_lines()
    return quality.reject_counts(
        quality.validate_lines(lines, date, TimeSlots(timepoints))
    )


def signal_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the POS and NET files into a single DataFrame of records."""
    return read_records(spark, DataFolder(spark, data_dir).text_files("signal_lines"))


def signals_on_date(
    spark: SparkSession, data_dir: str, date: str = defaults.DWELL_DATE
) -> DataFrame:
    """Return the signalling records for ``date``."""
    records = parse_records(DataFolder(spark, data_dir).signal_lines())
    return dwell.signals_on_date(records, date).select(*RECORD_COLUMNS)


def valid_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the POS and NET feeds and return the resulting signal table."""
    data = DataFolder(spark, data_dir)
    table_path = data.new_output("signals")
    jobs.load_signals(data.signal_lines(), table_path)
    return read_loaded(spark, table_path, SIGNAL_SCHEMA)


def assign_time_slots(
    spark: SparkSession, data_dir: str, timepoints: str = defaults.TIMEPOINTS
) -> DataFrame:
    """Assign each signal to a day and time slot."""
    signals = parse_signals(
        DataFolder(spark, data_dir).signal_lines(), TimeSlots(timepoints)
    )
    return signals.select("imsi", "cgi", "ts", "day", "slot")


def dedupe_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate signals to one cell per subscriber and second, with counts of candidate records and cells."""
    return quality.signal_conflicts(DataFolder(spark, data_dir).signals())


def dwell_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the duration of each position and flag whether it counts as dwell time."""
    return dwell.mark_active(_compute_dwell_intervals(DataFolder(spark, data_dir)))


def active_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals that count as dwell time."""
    return dwell.active_intervals(_compute_dwell_intervals(DataFolder(spark, data_dir)))


def dwell_time_backfill(
    spark: SparkSession, data_dir: str, timepoints: str = defaults.TIMEPOINTS
) -> DataFrame:
    """Backfill dwell time for all dates and return the output rows."""
    data = DataFolder(spark, data_dir)
    return jobs.backfill_dwell_time(
        data.signal_lines(), data.new_output("dwell"), TimeSlots(timepoints)
    )


def dwell_time_upsert(
    spark: SparkSession,
    data_dir: str,
    cut: str = defaults.SIGNAL_DELIVERY_CUTOFF,
    timepoints: str = defaults.RUSH_HOUR_TIMEPOINTS,
) -> DataFrame:
    """Build the dwell table from lines that arrived before ``cut``, upsert the rest and return the changes."""
    data = DataFolder(spark, data_dir)
    store = DwellStore(spark, data.new_output("dwell"), TimeSlots(timepoints))
    for delivery_id, lines in enumerate(
        split_by_arrival(data.signal_lines(), [cut]), start=1
    ):
        store.apply(delivery_id, parse_signals(lines, store.slots))
    return dwell.dwell_changes(store.read(version=1), store.read(version=2))


def dwell_to_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export visit files derived from dwell time and return their rows."""
    data = DataFolder(spark, data_dir)
    return jobs.export_visits(
        data.signal_lines(), data.cell_sites(), data.new_output("visits")
    ).rows


def signal_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality issues per input file."""
    return quality.feed_quality(DataFolder(spark, data_dir).signal_lines())


def cell_register_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatches between the cell register and the cells observed in signals."""
    data = DataFolder(spark, data_dir)
    return quality.register_audit(data.signals(), data.cell_sites())


def net_last_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each internet access to the preceding position update (as-of join)."""
    return quality.net_last_position(DataFolder(spark, data_dir).signals())


def dwell_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up subscriber counts and dwell minutes from cell level to network level."""
    data = DataFolder(spark, data_dir)
    return cells.dwell_rollup(_compute_dwell_seconds(data), data.cell_sites())


def approx_dwell_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate dwell time percentiles per district and slot."""
    data = DataFolder(spark, data_dir)
    return cells.dwell_quantiles(_compute_dwell_seconds(data), data.cell_sites())


def cell_peak_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peak occupancy per cell and day."""
    return cells.peak_occupancy(active_intervals(spark, data_dir))


def cell_handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count handovers and ping-pong handovers per cell pair."""
    return cells.handover_counts(
        cells.handovers(_positions(DataFolder(spark, data_dir)))
    )


def cell_position_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each cell's position from its handovers and compute the distance to its registered position."""
    data = DataFolder(spark, data_dir)
    return cells.estimate_positions(
        cells.cell_links(cells.handovers(_positions(data))), data.cell_sites()
    )


def net_top_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most used internet hosts per district and slot."""
    data = DataFolder(spark, data_dir)
    return cells.top_hosts(data.signals(), data.cell_sites())


def cell_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each subscriber's positions into continuous stays in a single cell."""
    return subscribers.cell_stays(_positions(DataFolder(spark, data_dir)))


def phone_off_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than an hour in each subscriber's signals."""
    return subscribers.phone_off_periods(DataFolder(spark, data_dir).signals())


def home_work_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each subscriber's home and work cells."""
    return subscribers.home_work_cells(
        _compute_dwell_seconds(DataFolder(spark, data_dir))
    )


def commute_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute commuter counts and commute distances per district pair."""
    return subscribers.commute_flows(
        home_work_cells(spark, data_dir), DataFolder(spark, data_dir).cell_sites()
    )


def place_catchment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each location's residents, workers and visitors by home district."""
    data = DataFolder(spark, data_dir)
    return subscribers.place_catchment(_compute_dwell_seconds(data), data.cell_sites())


def mobility_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each subscriber's activity centroid and mobility radius."""
    data = DataFolder(spark, data_dir)
    return subscribers.mobility_radius(_compute_dwell_seconds(data), data.cell_sites())


def trajectory_denoising(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscriber's stays and trips, with cell oscillation removed and impossible trips flagged."""
    data = DataFolder(spark, data_dir)
    positions = materialize(_positions(data))
    sites = data.cell_sites()
    stays = trajectories.detect_stays(positions, sites)
    return trajectories.stays_and_trips(
        stays, identities.impossible_jumps(positions, sites)
    )


def denoised_dwell_time(
    spark: SparkSession, data_dir: str, timepoints: str = defaults.TIMEPOINTS
) -> DataFrame:
    """Compute dwell minutes per subscriber, day, slot and location, excluding cell oscillation and pass-by locations."""
    data = DataFolder(spark, data_dir)
    stays = trajectories.detect_stays(_positions(data), data.cell_sites())
    return trajectories.place_dwell_time(stays, TimeSlots(timepoints))


def trip_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate denoised, physically possible trips by origin, destination and arrival hour."""
    return trajectories.trip_flows(trajectory_denoising(spark, data_dir))


def handset_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscriber's handset history, with the start and end of each usage period."""
    return identities.handset_history(DataFolder(spark, data_dir).signals())


def device_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of subscribers connected by shared handsets."""
    return identities.device_groups(DataFolder(spark, data_dir).signals())


def impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subscribers observed at two distant locations at nearly the same time."""
    data = DataFolder(spark, data_dir)
    return identities.impossible_travel(_positions(data), data.cell_sites())


def travel_companions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of subscribers whose handovers repeatedly co-occur."""
    return identities.travel_companions(
        cells.handovers(_positions(DataFolder(spark, data_dir)))
    )
