"""Column expressions. All are shuffle-free and work on streaming DataFrames."""
