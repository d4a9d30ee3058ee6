"""Data sources and sinks: directories, the auction site, catalog tables and SQL databases."""
