"""Fleet status and utilization."""
