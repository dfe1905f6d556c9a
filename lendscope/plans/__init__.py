"""The credit-risk jobs, each a function of a SparkSession and a data folder."""
