"""Structured Streaming jobs.

Each job takes a streaming DataFrame and returns configured but unstarted writers, so the caller
chooses the trigger. When restarted from the same checkpoint, a job resumes where it stopped with
exactly-once semantics.
"""
