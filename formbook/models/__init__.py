"""Training, tuning, calibrating, stacking and explaining win models with MLlib."""
