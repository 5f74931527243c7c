"""Column expressions: text cleaning, JSON payloads and envelopes, event times, validation."""
