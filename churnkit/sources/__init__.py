"""Readers and loaders: the typed customer table, CSV exports and score deliveries."""
