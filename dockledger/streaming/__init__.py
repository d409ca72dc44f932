"""Structured Streaming jobs that replace the daily full refresh.

Each job reads a landing folder and resumes from a checkpoint stored under its output location.
No watermarks are used, since late data must never be dropped.
"""
