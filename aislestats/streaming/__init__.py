"""Structured Streaming jobs that update tables incrementally as files arrive.

Late rows are never dropped, so no job uses a watermark. State that grows only with elapsed time is
kept in Spark's state store. State that grows with event volume is kept in a time-partitioned table,
which each micro-batch prefilters by its own keys before any shuffle.

By default, a job processes the available data and stops, and the next run with the same
``output_dir`` resumes from there. Pass a ``Pace`` with ``poll_seconds`` to keep it running.
"""
