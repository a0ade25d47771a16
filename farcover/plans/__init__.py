"""Composite plans: the two-round k-center with outliers and its reports."""
