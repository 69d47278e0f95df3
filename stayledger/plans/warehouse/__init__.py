"""Loading and maintaining stored tables."""
