"""Query plan helpers for handling data skew when one symbol has a large share of the rows."""
