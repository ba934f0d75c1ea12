"""Batch jobs that take directory paths and publish their results there."""
