"""Jobs that report on sites, classes and years."""
