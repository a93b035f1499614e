"""Run monitoring: summaries, outlier detection, sketch-based estimates and ML models."""
