"""Jobs that track the change history of the inputs and maintain incremental tables."""
