"""Text corpus preparation for language model training: filtering, deduplication and packing.

The operators take and return DataFrames; :mod:`cohortflow.llm.queries` applies each to a folder of
tables. Nothing else in the library depends on this subpackage.
"""
