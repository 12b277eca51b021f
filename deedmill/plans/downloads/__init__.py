"""Plan, run and monitor downloads of PDF extracts."""
