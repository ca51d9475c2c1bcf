"""Ingestion of possibly malformed files: valid lines are loaded and invalid lines quarantined."""
