"""Column expressions shared by the jobs: text cleaning, matching, JSON and dates."""
