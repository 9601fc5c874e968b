"""DataFrame-to-DataFrame operators: profiles, linkage scoring, recommendation,
sequencing, zone lookup, trip cleaning and spatial joins."""
