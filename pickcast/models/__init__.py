"""Gradient-boosted tree models: one small model per series, or one large model pooled across all series."""
