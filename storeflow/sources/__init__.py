"""Input readers, warehouse table storage and output writers."""
