"""Column expressions for text, URLs, HTML, HTTP headers and timestamps."""
