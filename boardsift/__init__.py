"""Spark jobs that turn captured job-board pages into clean tables of job postings."""
