"""Sketch-based estimates and machine learning models."""
