"""Batch jobs and analyses. They take DataFrames, sinks and settings as arguments."""
