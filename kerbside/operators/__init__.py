"""Core analytics as pure DataFrame transformations with no I/O."""
