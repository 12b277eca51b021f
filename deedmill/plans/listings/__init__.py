"""Scrape, search and validate captured result pages."""
