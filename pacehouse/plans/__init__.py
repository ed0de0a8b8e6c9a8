"""Batch jobs that move data: extract, stage, load, refresh and build models."""
