"""End-to-end jobs that read the input tables, write the stored tables and read them back."""
