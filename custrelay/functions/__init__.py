"""Column expressions: JSON, text cleaning, ids and delivery outcomes."""
