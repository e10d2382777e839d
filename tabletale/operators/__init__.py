"""Row jobs: rendering, numbering, packing, definitions and the corpus."""
