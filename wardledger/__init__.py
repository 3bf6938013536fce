"""A Spark warehouse for monthly emergency-department returns.

Each monthly CSV file lists every provider. The package validates and stages those files, maintains a
month dimension, an SCD Type 2 provider dimension and a fact table, and audits the provider codes.
"""

__version__ = "0.1.0"
