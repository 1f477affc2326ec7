"""Source extracts: reading, type inference and staging."""
