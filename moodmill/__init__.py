"""Binary sentiment classification (happy or sad) of short texts on Apache Spark."""

__version__ = "0.1.0"
