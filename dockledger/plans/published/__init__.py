"""Jobs that read previously published dashboard JSON files."""
