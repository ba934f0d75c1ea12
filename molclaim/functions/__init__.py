"""Row-level functions: column expressions, and helpers that Python tasks apply to a single molecule or page."""
