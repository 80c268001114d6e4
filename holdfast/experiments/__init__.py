"""Statistics and verdicts for A/B and multi-arm experiments."""
