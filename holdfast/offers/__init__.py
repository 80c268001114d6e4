"""Convert churn scores into risk tiers, offers and the action payload."""
