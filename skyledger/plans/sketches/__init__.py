"""Low-cost daily estimates for the whole network, computed from bounded-size sketches."""
