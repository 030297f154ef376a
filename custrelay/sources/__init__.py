"""Edges of the data flow: CSV folders, the keyed store, the warehouse and HTTP."""
