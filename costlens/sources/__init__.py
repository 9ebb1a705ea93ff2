"""sources of costlens."""
