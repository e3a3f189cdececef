"""DataFrame -> DataFrame steps of the order jobs."""
