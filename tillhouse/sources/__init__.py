"""Data sources and sinks: landing stores, versioned tables and scratch space."""
