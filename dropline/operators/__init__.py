"""DataFrame-to-DataFrame steps: version chains, events, files, messages, remote listings, topics."""
