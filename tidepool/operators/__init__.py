"""Generic stream-analytics operators expressed as DataFrame transformations."""
