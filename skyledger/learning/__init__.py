"""Models trained on the weather tables. Data is processed in Spark; only model parameters are collected."""
