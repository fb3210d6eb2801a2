"""Column-level building blocks: JSON text, seals and masking."""
