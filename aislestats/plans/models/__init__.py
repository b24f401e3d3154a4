"""Models trained on event data, each saved with evaluation metrics from held-out data."""
