"""streaming of costlens."""
