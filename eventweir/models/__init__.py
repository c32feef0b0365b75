"""Models trained on the clean table and evaluated on its most recent dates."""
