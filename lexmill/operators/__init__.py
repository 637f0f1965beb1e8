"""Table operators that take and return DataFrames and store fitted state in tables."""
