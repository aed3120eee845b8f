"""The star schema as DataFrame plans: cleaning, dimensions, fact, mart, KPIs and checks."""
