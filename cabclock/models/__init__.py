"""Fitting, saving, scoring and evaluating the duration models."""
