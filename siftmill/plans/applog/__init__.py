"""Application server log jobs: text parsing, error reports and anomaly detection."""
