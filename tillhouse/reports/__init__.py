"""Business reports and data diagnostics over the star schema."""
