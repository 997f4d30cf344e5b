"""DataFrame-to-DataFrame operators over posts, messages and envelopes."""
