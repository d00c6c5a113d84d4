"""Structured Streaming jobs that keep tables up to date as records and changes arrive.

Each job stores its tables and checkpoint under one destination, and writes batch ``n`` as version
``n`` of a :class:`~cohortflow.sources.versions.VersionedTable`. Writes are idempotent: a batch
replayed after a restart builds on earlier versions and overwrites its own, so no rows are lost or
duplicated.
"""
