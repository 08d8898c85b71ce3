"""Structured Streaming jobs over trip files as they land.

Each job runs with an ``availableNow`` trigger: it processes every file that
has landed since its last run and stops, keeping its progress in a
checkpoint folder. Calling it again after a stop, or after more files land,
resumes from there without losing or repeating rows.
"""
