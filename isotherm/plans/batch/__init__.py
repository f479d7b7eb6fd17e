"""The batch job that refreshes the history, the snapshot and their reports in a single run."""
