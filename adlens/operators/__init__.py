"""DataFrame-to-DataFrame operators for decoding, metrics, audience, quality and history."""
