"""DataFrame operators: shaping, envelopes, rollups and analytics."""
