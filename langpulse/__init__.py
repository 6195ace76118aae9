"""langpulse: programming-language usage reports from commits, Q&A questions and job adverts, on Spark."""

__version__ = "0.1.0"
