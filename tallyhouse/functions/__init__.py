"""Column expressions shared by the models and checks; all are built-in Spark functions."""
