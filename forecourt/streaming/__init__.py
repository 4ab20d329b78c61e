"""Structured Streaming jobs that update tables incrementally as files arrive.

Each job processes the available files, then returns its table. Restarted with the same ``output_dir``, it
resumes with the files added since the last run; given a ``TriggerConfig`` with an interval, it keeps
running. Sales can arrive months late and must still count, so there are no watermarks, and results do not
depend on arrival order or batch boundaries.

Spark disables adaptive query execution for stateful streams, and with it skew join handling. Jobs that
need joins therefore run them inside each micro-batch and keep their running totals in their own tables.
"""
