"""Cross-source reports: catalogue reconciliation and analysis of the three sales channels."""
