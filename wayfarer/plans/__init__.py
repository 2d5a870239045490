"""End-to-end jobs that chain the operators over the raw tables."""
