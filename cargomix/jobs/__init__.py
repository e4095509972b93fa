"""End-to-end jobs that take settings and paths, run every stage and publish the result."""
