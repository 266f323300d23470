"""Transform raw feeds into a typed star schema."""
