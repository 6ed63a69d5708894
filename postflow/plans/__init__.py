"""Batch jobs that move posts between requests, topic, lake and tables, or repair stored data."""
