"""Table loaders and parsers of raw CSV and JSON text feeds."""
