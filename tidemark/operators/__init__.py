"""Reusable, skew-resistant DataFrame transformations that keep hot keys from overloading a task."""
