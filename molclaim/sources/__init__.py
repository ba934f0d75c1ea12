"""Readers and writers for input tables, feed and molecule files, the warehouse, reports and scratch tables."""
