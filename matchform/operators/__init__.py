"""General-purpose operators that Spark lacks, designed to handle skewed keys."""
