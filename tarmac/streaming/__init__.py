"""Incremental jobs on Structured Streaming.

Feeds land as files in a landing folder. Each job reads the folder as a
stream, keeps its progress in a checkpoint folder and writes through a
transactional file sink, so a stop, restart or retried batch never adds a row
twice. ``trigger(availableNow=True)`` runs the hourly schedule: each run
processes whatever landed since the last one and stops.
"""
