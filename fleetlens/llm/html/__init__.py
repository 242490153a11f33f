"""Main content extraction for web pages. See ``extraction`` for the entry point."""
