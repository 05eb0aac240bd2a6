"""Models that predict whether a student will answer a question correctly."""
