"""Individual pipeline steps, for tracing how a metric is derived."""
