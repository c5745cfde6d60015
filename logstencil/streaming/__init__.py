"""Structured Streaming jobs.

Each function takes a streaming DataFrame and a folder for its checkpoint and tables, and returns a
:class:`~logstencil.streaming.job.StreamJob`. A job restarted on the same folder resumes with
exactly-once semantics. No job uses a watermark, because late-arriving lines must still be counted.
"""
