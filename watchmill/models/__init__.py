"""Small models fitted with Spark, stored as JSON parameters and applied as column expressions."""
