"""quotelake: a Spark-native asset-price lakehouse.

Raw provider feeds become landing documents, landing documents stream into
bronze and silver tables, and the silver quote table answers quality and
market questions. Every job is a DataFrame plan that runs distributed.
"""

__version__ = "0.1.0"
