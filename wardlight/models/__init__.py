"""Models trained on readings and alerts."""
