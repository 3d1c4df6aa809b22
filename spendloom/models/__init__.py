"""Deterministic statistical models of spend and site behaviour."""
