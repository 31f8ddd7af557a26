"""Reading, loading and writing the raw, forecast and mart tables."""
