"""Table scans and sinks and request parsing."""
