SELECT * EXCLUDE (loaded_at) FROM checked_writes
