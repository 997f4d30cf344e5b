"""End-to-end plans: searches, topic reports and batch reports."""
