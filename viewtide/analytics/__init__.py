"""Reports on growth, performance, tags, charts and data quality."""
