"""Price-tick stream: decoding, running statistics, windows, sessions, alerts and throughput."""
