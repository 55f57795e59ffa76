"""Column expressions shared by the jobs: parsing, measures and statistics."""
