"""Building the bronze, silver and gold tables."""
