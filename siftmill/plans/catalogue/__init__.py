"""Change data capture (CDC) for the product master, from daily snapshots and its change log."""
