"""Climate analyses beyond the yearly history: seasonality, gaps, regions, zones and imputation."""
