"""Warehouse transformations as DataFrame-to-DataFrame functions. Jobs are responsible for writing the results."""
