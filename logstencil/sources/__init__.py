"""Readers for log tables and log files."""
