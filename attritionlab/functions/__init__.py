"""Column expressions: clock-time parsing, bands, labels and safe names."""
