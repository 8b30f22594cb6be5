"""Spark MLlib models trained on warehouse data, intended to replace the hand-written rules."""
