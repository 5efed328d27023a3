"""E-commerce order feed jobs: validation, deduplication, rollups and daily loads."""
