"""Queries over the current state of the fleet."""
