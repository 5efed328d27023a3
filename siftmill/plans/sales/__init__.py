"""Lenient cleaning and data contract validation for sales lines that stores upload as text."""
