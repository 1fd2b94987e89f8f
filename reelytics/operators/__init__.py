"""Relational operators with the null, tie and skew handling the reports share."""
