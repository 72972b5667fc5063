"""Typed table loading, file scans and sinks."""
