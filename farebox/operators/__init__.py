"""DataFrame-to-DataFrame operators: demand, rollups, profiling, inventory,
normalisation, validation and link extraction."""
