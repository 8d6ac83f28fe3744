"""Training, publishing and applying fraud models."""
