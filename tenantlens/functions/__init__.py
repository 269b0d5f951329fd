"""Column-level helpers: renaming and conforming frames, strict JSON typing, sorted sets."""
