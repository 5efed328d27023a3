"""Normalise nested JSON web orders into tables and validate the load."""
