"""A dimensional warehouse for flight and fleet data, built on PySpark."""
