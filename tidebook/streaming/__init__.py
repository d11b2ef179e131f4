"""Streaming jobs that incrementally process the raw tables as files arrive.

Each job takes the raw data directory, an `output` directory for its tables and a `progress` directory for Spark
checkpoints, and returns its main table when it stops. Restarted with the same directories, it resumes without
losing or duplicating rows. Jobs that consume the socket feed can read it from multiple `sources` instead.

Late data is never dropped, so there are no watermarks. Unbounded state is therefore kept in the stored tables
rather than in Spark's state store, and each micro-batch appends only its changes.
"""
