"""Models trained on the sensor readings and the archive."""
