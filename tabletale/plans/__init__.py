"""Planning over the catalog: selection, classification, relations, profiles."""
