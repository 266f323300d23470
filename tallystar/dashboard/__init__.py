"""Dashboard data layer: widget datasets, drill-downs and global filters."""
