"""Input tables, sinks, workbook decoding and boundary documents."""
