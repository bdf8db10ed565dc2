"""Arrest prediction with MLlib: encoding, training, tuning, scoring and explainability."""
