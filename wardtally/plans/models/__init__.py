"""Models trained on the encounters and the catalog."""
