"""DataFrame transformations that process all series at once and perform no I/O."""
