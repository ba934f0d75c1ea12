"""Shared runtime utilities: session setup, file system access and scratch storage for intermediate tables."""
