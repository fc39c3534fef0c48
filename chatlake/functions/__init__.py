"""Column expressions: text handling, phone masking and canonical JSON."""
