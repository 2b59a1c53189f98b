"""Streaming jobs. Each takes a streaming DataFrame and a target directory and returns a `LiveJob`.

A job restarted with the same target resumes where it stopped, with no data loss or duplicates.
"""
