"""Trip cleaning spec, layer loads, quality checks and gold reports."""
