"""Chemical patent analytics on Apache Spark: find the patents that claim a molecule and when they expire."""

__version__ = "0.1.0"
