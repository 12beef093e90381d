"""Data sources and sinks: the provider API, input datasets, tables, the landing folder and CSV reports."""
