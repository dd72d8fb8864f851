"""Storage for a run's intermediate tables and for published datasets."""
