"""Operators over mobile-network signalling.

``signals`` holds rows from ``sources.signals.parse_signals`` or a loaded signal table. ``positions`` holds signals
deduplicated to one cell per subscriber and second, ``intervals`` holds the duration of each position, and ``dwell``
sums those durations per subscriber, day, slot and cell. ``sites`` is the cell reference table.
"""
