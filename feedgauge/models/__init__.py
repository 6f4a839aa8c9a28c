"""Operators that train on one period of historical data and score another."""
