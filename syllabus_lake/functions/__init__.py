"""Column expressions shared by the layers: JSON checks and parsing, label decoding, text rules."""
