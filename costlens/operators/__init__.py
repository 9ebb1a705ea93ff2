"""operators of costlens."""
