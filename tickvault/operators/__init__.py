"""DataFrame operators behind the store: conform, merge, overview, ranges, deletes."""
