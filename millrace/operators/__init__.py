"""Dataset-agnostic DataFrame transforms."""
