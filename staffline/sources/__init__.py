"""Reading HR extracts, binding logical names to physical tables, and sinks."""
