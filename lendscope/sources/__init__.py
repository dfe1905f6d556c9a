"""Reading, landing and writing the credit tables."""
