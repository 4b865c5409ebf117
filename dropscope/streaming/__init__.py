"""Continuous and incremental versions of the jobs."""
