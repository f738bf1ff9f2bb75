"""JSON Lines deliveries, stored as one row per raw line. Malformed lines do not affect others."""
