"""Main text extraction for web pages. See ``extraction`` for the entry points."""
