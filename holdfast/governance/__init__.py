"""Retraining triggers and the shadow-mode log of the dispatch agent."""
