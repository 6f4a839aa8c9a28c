"""Audience, session and account analytics."""
