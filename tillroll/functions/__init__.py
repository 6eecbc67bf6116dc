"""Column expressions shared by the jobs: money, calendar, image headers."""
