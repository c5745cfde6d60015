"""Similarity joins between log lines and a template catalog."""
