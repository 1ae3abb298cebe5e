"""Data sources and sinks: the exchange API, landed responses, files and the store."""
