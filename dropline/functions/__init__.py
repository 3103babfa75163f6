"""Column expressions: line splitting and counting, UTF-16 widths, headers, charsets."""
