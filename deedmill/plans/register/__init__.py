"""Deduplicate scraped deeds into a typed register, with version history and gap reports."""
