"""Batch jobs that read files or tables and write results to a caller-specified destination."""
