"""Model features derived from a runner's own row, its race and its history."""
