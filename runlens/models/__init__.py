"""Models trained on historical runs, each evaluated on held-out data against a simple baseline."""
