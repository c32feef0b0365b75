"""Structured Streaming jobs.

Each job is returned as a `DataStreamWriter`, so the caller chooses the trigger and checkpoint
location. Jobs can be stopped and restarted at any point without data loss or duplicates.
"""
