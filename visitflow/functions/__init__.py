"""Column expressions shared by the jobs (JSON fields, times, literal decoding)."""
