"""Skew-resistant DataFrame transformations. None of them shuffles all rows for a key to a single task."""
