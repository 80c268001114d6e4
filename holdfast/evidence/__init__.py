"""Ranking, approval and testing of retention interventions drawn from published studies."""
