"""Outputs: CSV and row-text report sinks, versioned stored tables."""
