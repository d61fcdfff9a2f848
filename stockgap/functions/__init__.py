"""Column expressions shared by the mart, reports and streaming jobs."""
