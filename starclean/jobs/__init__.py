"""Batch jobs that read a warehouse and publish tables to it."""
