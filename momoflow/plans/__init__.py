"""Analytical queries, batch jobs and the daily pipeline."""
