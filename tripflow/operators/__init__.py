"""DataFrame -> DataFrame building blocks of the trip analytics jobs."""
