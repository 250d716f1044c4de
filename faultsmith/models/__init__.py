"""Small models that are fitted by Spark jobs and applied as column expressions."""
