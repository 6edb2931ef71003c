"""Reports implemented as DataFrame transformations, grouped by subject area."""
