"""Domain-independent DataFrame operators that return exact results even with heavy key skew."""
