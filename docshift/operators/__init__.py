"""DataFrame-to-DataFrame operators: splitting, merging by key, ranking, replaying logs."""
