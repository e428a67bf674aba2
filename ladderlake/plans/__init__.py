"""Jobs: the three marts and the roster and match loads."""
