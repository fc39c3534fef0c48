"""Whole jobs composed from the operators, and their entry points over a table folder."""
