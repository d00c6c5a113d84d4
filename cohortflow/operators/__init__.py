"""``DataFrame -> DataFrame`` transformations that chain with ``DataFrame.transform``.

Offence, person and record keys are all skewed. Every window here therefore runs over
pre-aggregated counts, so partition size is bounded by the number of time steps or distinct
offences rather than by the number of records.
"""
