"""Jobs that process the biohazard log and the operating-room case log."""
