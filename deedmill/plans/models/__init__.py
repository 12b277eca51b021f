"""Models that infer values missing from scraped data and translation service responses."""
