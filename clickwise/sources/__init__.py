"""Reading the raw inputs and writing derived tables."""
