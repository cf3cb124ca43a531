"""Structured Streaming jobs that keep warehouse tables up to date.

Each `track_...` function takes streaming DataFrames and returns an unstarted writer, so the
caller chooses the trigger. Each `stream_...` job runs one of them over the currently available
files and returns the resulting table.

Figures can be revised years later, so there are no watermarks and late data is never dropped.
Every micro-batch is written with upserts, so replaying a batch after a restart is idempotent.
"""
