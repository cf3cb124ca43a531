"""Data sources and sinks: input tables, downloads, workbook decoding and published tables."""
