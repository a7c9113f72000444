"""Jobs that write to the lake."""
