"""Install analytics, based on polls of the target cluster's library list after an install request."""
