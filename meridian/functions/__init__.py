"""Shared column expressions: guarded casts, text cleaning, NULL-safe arithmetic."""
