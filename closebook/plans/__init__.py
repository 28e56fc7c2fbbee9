"""Jobs that chain operators, read and write tables, and report run metrics."""
