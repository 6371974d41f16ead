"""Quality checks on delivered files, raw exports and the stored table for issues cleaning misses."""
