"""Generic DataFrame transformations, independent of the three domains."""
