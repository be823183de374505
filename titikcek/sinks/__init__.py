"""Writers: Parquet stages, per-district outputs and GeoJSON feature collections."""
