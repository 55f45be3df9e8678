"""Turn labelled network flows into machine-learning datasets with Apache Spark."""

__version__ = "0.1.0"
