"""Data sources and storage: input files and catalog tables."""
