"""Domain-independent Spark utilities: sessions, scratch tables and skew handling."""
