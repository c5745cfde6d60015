"""Detecting repeated byte sequences, repeated lines and near-duplicate documents."""
