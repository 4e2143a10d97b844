"""Data sources and sinks: input tables, the message broker and durable stores."""
