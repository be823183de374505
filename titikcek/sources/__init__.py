"""Readers: register tables, raw JSON deliveries, boundary and point GeoJSON."""
