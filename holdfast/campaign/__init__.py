"""Retention campaign execution and measurement."""
