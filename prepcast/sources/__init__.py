"""Order data sources and result storage."""
