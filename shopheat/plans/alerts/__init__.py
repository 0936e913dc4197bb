"""Traffic anomaly alerts: surges, drops and individual users who distort a hot list."""
