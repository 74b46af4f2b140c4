"""Restartable multi-step workflows that persist their results."""
