"""Models trained on warehouse data: return risk, demand, recommendations and catalogue imputation."""
