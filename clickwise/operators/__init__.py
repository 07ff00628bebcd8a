"""DataFrame-to-DataFrame operators: scans, windows, ranking, sessions and layout."""
