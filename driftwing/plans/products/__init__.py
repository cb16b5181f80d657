"""The cleaned time series and its derived products: trajectories, profiles and acoustics files."""
