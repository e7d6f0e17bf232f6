"""Shared file system paths and scratch storage that survives executor loss."""
