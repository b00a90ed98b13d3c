"""Business rules as Spark column expressions."""
