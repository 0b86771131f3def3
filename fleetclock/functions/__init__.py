"""Column expressions shared by the jobs, and the CSV record splitter."""
