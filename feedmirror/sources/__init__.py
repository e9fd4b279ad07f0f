"""Input sources: declared tables, HTTP responses, service metadata, task files and run logs."""
