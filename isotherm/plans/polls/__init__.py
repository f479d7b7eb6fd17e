"""Parse weather polls, score them against historical baselines and serve the results."""
