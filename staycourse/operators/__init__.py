"""Generic DataFrame transformations with no college-specific logic."""
