"""DataFrame transformations for the alerting pipeline, from raw messages to the status board."""
