"""Models trained on the shop's tables. Predictive models are evaluated on held-out data."""
