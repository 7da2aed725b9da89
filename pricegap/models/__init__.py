"""Models trained on and applied to the stored tables."""
