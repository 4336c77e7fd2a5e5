"""riskframe: screening first purchases of new users for fraud, on Spark.

The package places purchases in countries with an address-range join, derives
device, address and timing features, profiles them, trains boosted-tree
classifiers, combines model scores with the flash rule (a purchase exactly one
second after signup), evaluates the result and routes users to risk tiers, in
batch and as streams.  Every step is a function from DataFrame to DataFrame.
"""

__version__ = "0.1.0"
