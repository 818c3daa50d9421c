"""Models trained on clean readings."""
