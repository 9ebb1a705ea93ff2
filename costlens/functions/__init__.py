"""functions of costlens."""
