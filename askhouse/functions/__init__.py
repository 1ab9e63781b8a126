"""Row-level expressions: tag tokens, strict casts, date keys and SQL quoting."""
