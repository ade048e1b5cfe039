"""End-to-end jobs that read inputs, apply transformations and write outputs."""
