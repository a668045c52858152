"""Batch jobs that combine sources and operators to write output tables."""
