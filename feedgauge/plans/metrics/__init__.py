"""Daily and 15-minute metrics."""
