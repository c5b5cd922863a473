"""Air-quality analytics: city, station, spatial and sketch-based reports."""
