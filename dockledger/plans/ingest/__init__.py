"""Jobs that convert raw manifests, in any of the three input formats, into clean records."""
