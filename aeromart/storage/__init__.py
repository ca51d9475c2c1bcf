"""Storage layer: datasets, catalog tables, incrementally maintained tables and scratch space."""
