"""Running streaming queries: the runner, per-batch report listener and summary tables."""
