"""Models for trends, forecasts, peer groups and match scores. All training is distributed."""
