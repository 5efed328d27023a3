"""Traffic, error and latency reports for the gateway request log."""
