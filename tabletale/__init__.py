"""tabletale: relational tables to plain-language context, on Spark."""
