"""Whole jobs over a dataset folder, and the ML pipeline stages they use."""
