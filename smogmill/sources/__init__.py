"""Storage access for input tables, the landing area, the warehouse and scratch space."""
