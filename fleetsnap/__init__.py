"""Back up, restore and analyse the software libraries of a fleet of compute clusters with PySpark."""

__version__ = "0.1.0"
