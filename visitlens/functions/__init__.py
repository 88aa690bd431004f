"""Column expressions and one-pass global statistics."""
