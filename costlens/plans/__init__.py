"""plans of costlens."""
