"""Map-ready tables: markers, tiles, hotspots and marker positions."""
