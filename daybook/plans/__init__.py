"""End-to-end jobs composed from the operators, one module per data area."""
