"""Tables that persist across runs and are updated incrementally with each input batch."""
