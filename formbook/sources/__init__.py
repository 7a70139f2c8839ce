"""I/O for reading inputs, publishing outputs and persisting intermediate tables."""
