"""Response times in New York's five boroughs."""
