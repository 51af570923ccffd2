"""Relational operators: DataFrame-to-DataFrame steps with column names and
constants as arguments."""
