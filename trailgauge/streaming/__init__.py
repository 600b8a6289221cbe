"""Structured Streaming jobs.

Each job takes a stream of lines and a folder for its tables and checkpoint, and returns a ``DataStreamWriter``. The
caller sets the trigger and starts the query; restarting it with the same folder resumes from the checkpoint.

Lateness is determined by each line's ``arrived_at`` rather than a watermark, so results are independent of micro-batch
boundaries and no line is silently dropped. Tables are up to date after every micro-batch: no output is held in state
until a window closes.
"""
