"""Write, register, scan and import partitioned data lakes."""
