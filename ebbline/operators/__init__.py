"""Reusable DataFrame transformations for any table with a binary label."""
