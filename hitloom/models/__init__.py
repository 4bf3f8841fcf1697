"""Models trained on logs and events, each evaluated on held-out data."""
