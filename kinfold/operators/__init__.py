"""Customer mastering steps, implemented as DataFrame transformations."""
