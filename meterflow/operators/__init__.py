"""DataFrame -> DataFrame building blocks of the meter pipeline."""
