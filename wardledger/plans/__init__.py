"""Batch jobs. Each reads its input, runs the operators, and publishes its tables in one step."""
