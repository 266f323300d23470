"""Sales analytics on Spark: clean, validate, publish and report on a star schema."""

__version__ = "0.1.0"
