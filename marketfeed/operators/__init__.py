"""DataFrame operators: history transforms, per-key selection, bars, indicators,
graph walks, sketches and models."""
