"""Audits and descriptive views of the order history."""
