"""Library inventory analytics, based on the fleet's status documents."""
