"""Graph jobs over item-to-item and device-to-device relationships."""
