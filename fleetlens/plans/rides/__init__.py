"""Trip reconstruction and analysis."""
