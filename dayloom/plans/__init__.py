"""Business logic as DataFrame transformations that don't publish any output."""
