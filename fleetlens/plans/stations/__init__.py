"""Station attributes, availability and rebalancing."""
