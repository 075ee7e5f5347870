"""Column-level helpers: date parsing, calendar parts, safe arithmetic."""
