"""Structured Streaming jobs that incrementally update stored tables as facts and archives arrive.

Facts can arrive months late and must still be counted, so no job uses a watermark to drop late data.
"""
