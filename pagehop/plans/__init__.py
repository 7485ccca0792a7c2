"""End-to-end jobs that combine several operators over one graph."""
