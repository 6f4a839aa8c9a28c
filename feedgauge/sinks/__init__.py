"""Idempotent sinks that let jobs rerun without duplicating or losing rows."""
