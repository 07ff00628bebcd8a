"""Column expressions shared by the jobs: rendering, tokenizing and log-line parsing."""
