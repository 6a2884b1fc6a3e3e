"""The multi-label topic classifier: its features, learners, tuning and persistence."""
