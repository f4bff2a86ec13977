"""Storage I/O: input tables, the landing zone, the warehouse and scratch space."""
