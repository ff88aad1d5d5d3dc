"""Column functions: exact decimal arithmetic, zone-free time, score ladders, ranks."""
