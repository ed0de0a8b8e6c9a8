"""Input table readers, raw format parsers and user SQL script execution."""
