"""Column expressions that operate on a single value or page, without a shuffle."""
