"""Column expressions shared by the jobs, plus the per-page HTML helper."""
