"""Incremental jobs: each run processes the data that arrived since the last run, then stops."""
