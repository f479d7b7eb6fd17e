"""Domain-independent DataFrame operators for ranking, matching, regression and clustering."""
