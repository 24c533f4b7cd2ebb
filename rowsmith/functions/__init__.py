"""Column expressions: text handling, line parsing, record rendering and payload decoding."""
