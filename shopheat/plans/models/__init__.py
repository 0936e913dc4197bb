"""Models trained on archived events: statistical fits, clusters, forecasts and recommendations."""
