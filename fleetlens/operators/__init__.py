"""Composable DataFrame-to-DataFrame operators, independent of table locations."""
