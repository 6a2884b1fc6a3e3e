"""End-to-end batch jobs. Each takes input paths and a target, and is safe to rerun."""
