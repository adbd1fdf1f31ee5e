"""Structured Streaming jobs. Each is a `runner.Stream`; `runner.run` runs any set of them."""
