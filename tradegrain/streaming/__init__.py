"""Structured Streaming jobs that incrementally update results as report and revision files land.

Each job processes all available data and then stops. Progress is checkpointed in a per-job directory,
so a scheduled run or a restart after a crash resumes without losing or duplicating rows.
"""
