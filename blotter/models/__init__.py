"""Jobs that train models on the stored incidents and evaluate them on a time-based holdout set."""
