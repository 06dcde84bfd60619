"""DataFrame -> DataFrame steps of the catalog jobs."""
