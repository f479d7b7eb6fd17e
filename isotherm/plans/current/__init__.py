"""Current weather: forecast responses, the scored snapshot and forecast verification."""
