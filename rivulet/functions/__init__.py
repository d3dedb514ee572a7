"""Column expressions used by the operators: JSON codecs, text and time helpers."""
