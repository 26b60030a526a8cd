"""Business reports. Those that take a `Star` return the same results from a loaded warehouse and the source tables."""
