"""Jobs: each reads an export folder, runs one store operation and returns a frame."""
